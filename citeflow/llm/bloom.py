"""A Bloom filter of fixed size, filled by Spark in segments and read by all workers.

Every key belongs to one segment, so each segment is filled by a group of its
own and the driver only puts the finished segments together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEGMENTS = 64
PROBES = 5


def collect_filter(rows: DataFrame, bits: int, hashes: Callable[[pd.DataFrame], np.ndarray],
                   segments: int = SEGMENTS) -> np.ndarray:
    """Packed bits, one row for each segment, of the ``hashes`` that each group
    of ``rows`` (with a column ``segment``) stands for."""
    width = bits // segments

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        found, h = np.zeros(width, bool), hashes(part)
        step = (h >> np.uint64(32)) | np.uint64(1)
        for _ in range(PROBES):
            found[(h % np.uint64(width)).astype(np.int64)] = True
            h = h + step
        return pd.DataFrame({"segment": part["segment"][:1], "bits": [np.packbits(found).tobytes()]})

    out = np.zeros((segments, width // 8), np.uint8)
    for r in rows.groupBy("segment").applyInPandas(fill, "segment long, bits binary").toLocalIterator():
        out[r["segment"]] = np.frombuffer(r["bits"], np.uint8)
    return out


def segment_of(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(SEGMENTS)).astype(np.int64)


def held(bits: np.ndarray, segment: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Places in ``h`` whose hash is in the filter (or, rarely, seems to be)."""
    left, step, width = np.arange(len(h)), (h >> np.uint64(32)) | np.uint64(1), np.uint64(bits.shape[1] * 8)
    flat, start = bits.reshape(-1), segment * (bits.shape[1] * 8)
    for _ in range(PROBES):
        at = start + (h % width).astype(np.int64)
        yes = np.flatnonzero((flat.take(at >> 3) << (at & 7).astype(np.uint8)) & 128)
        if len(yes) < len(left):
            left, h, step, start = (x.take(yes) for x in (left, h, step, start))
        h = h + step
    return left
