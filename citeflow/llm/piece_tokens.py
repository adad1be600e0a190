"""Encodes and decodes texts with a SentencePiece model by way of a table of chunks.

Where no piece of the vocabulary has a white-space marker after another
character, pieces cannot cross the start of a marked word: the text can be cut
there, each distinct chunk segmented once, and the ids joined back by
position.  Every task keeps such a table, emptied when it holds
``TABLE_CHUNKS`` chunks.  One table for the whole corpus would have to be
joined with every word of every text, which moves several times the corpus;
segmenting a chunk again in another task costs less.

``check_model`` refuses a model for which the cut would be wrong: one with
pieces across a marker, with another normalisation than none, or without the
leading marker.  A null text counts as empty and has the end id alone.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.words import small_slices

MARKER = "▁"
TABLE_CHUNKS = 700_000
#: A run of markers and what follows up to the next one.
CHUNK = re.compile(r" +[^ ]*")


def check_model(model: sentencepiece.SentencePieceProcessor) -> None:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("the vocabulary has pieces that cross a white-space marker")
    probe = "  ﬁ a   b "
    if model.decode(model.encode(probe)) != probe or model.encode("a") != model.encode(MARKER + "a")[1:]:
        raise ValueError("the model changes texts before it cuts them")


class ChunkTable:
    """The distinct chunks met so far, numbered, and the ids of each."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, self.lone = model, model.piece_to_id(MARKER)
        self.clear()

    def clear(self) -> None:
        self.numbers = {"": 0}  # a marker alone, which the model would not encode
        self.ids, self.sizes = array("i", [self.lone]), array("i", [1])

    def add(self, chunks: list[str]) -> None:
        # The model puts a marker before what it encodes; the chunk's first is left out.
        encoded = self.model.encode(chunks, num_threads=1)
        self.numbers.update(zip(chunks, count(len(self.sizes))))
        self.ids.extend(chain.from_iterable(encoded))
        self.sizes.extend(map(len, encoded))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, an end id after each; and how many each has."""
        if len(self.numbers) > TABLE_CHUNKS:
            self.clear()
        chunks, counts = [], []
        for text in texts:
            if not text:
                found = []
            elif text[0] == " " or "  " in text or MARKER in text:  # markers in a row
                found = [c[1:] for c in CHUNK.findall(" " + text.replace(MARKER, " "))]
            else:
                found = text.split(" ")
            chunks += found
            counts.append(len(found))
        self.add(list(set(chunks) - self.numbers.keys()))
        at = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        known = np.array(self.sizes, np.int64)
        size, start = known[at], (np.cumsum(known) - known)[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = np.array(self.ids, np.int32)[np.repeat(start - (ends - size), size) + np.arange(total)]
        text_ends = np.concatenate([[0], ends])[np.cumsum(counts)]
        return np.insert(ids, text_ends, self.model.eos_id()), np.diff(text_ends, prepend=0) + 1


def encode_texts(spark: SparkSession, docs: DataFrame, model_path: str, keep: tuple[str, ...] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of each text, an end id last."""
    with open(model_path, "rb") as f:
        proto = f.read()
    check_model(sentencepiece.SentencePieceProcessor(model_proto=proto))
    shared = spark.sparkContext.broadcast(proto)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        for batch in small_slices(batches, "text"):
            ids, sizes = table.encode(batch.column("text").to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(ids))], [*keep, "ids"])

    rows = docs.select(*keep, F.col(text).alias("text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(encode, f"{kept}ids array<int>")


def decode_ids(spark: SparkSession, encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text that the ids stand for; null ids give an empty text."""
    with open(model_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = model.decode([ids or [] for ids in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded string")
