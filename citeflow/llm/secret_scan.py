"""Finds secrets in texts and tells owners' live-looking ones from copied examples.

Three base patterns report every match.  Long random-looking tokens are
candidates besides: those with a long run of letters and digits that changes
between cases and digits far more often than words, names in code, paths, urls
and dates do.  UUIDs are no candidates.  All findings are hashed and counted over the corpus: in
how many repositories and with how many owners does the same value occur?  A
value that many owners have is a copied example; one that stays with an owner
or two looks live.  Live-looking candidates are reported as well; copied
candidates are not.  Base findings are always reported, with the same verdict
beside them.  Masking is more careful: it leaves values that don't look random,
such as code, and long hexadecimal numbers that nothing assigns to a secret, such
as commit hashes and digits.

Only hashes of values leave the scan.  Null texts have no findings; null
repositories and owners count as one each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.llm.words import free_name, small_slices
from citeflow.session import stage

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
RUN = re.compile(r"[A-Za-z0-9]{12,}")
#: A change between lower case, upper case and digits, other than before a capitalised word.
CHANGE = re.compile(r"(?![A-Z][a-z]{2})(?:(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z]))")
#: Changes a character that a random-looking run has more of; random letters and digits have about 0.35.
LEAST_CHANGES = 0.2
KINDS = ("assign", "access", "hex", "owned")
#: A value that more owners than this have is an example.
MAX_OWNERS = 2
#: Bits a character that a candidate has at least; words and repeated patterns have fewer.
LEAST_ENTROPY = 3.0


def _random_looking(value: str) -> bool:
    if not (re.search(r"[0-9]", value) and re.search(r"[A-Za-z]", value)) or UUID.search(value):
        return False
    if not any(len(CHANGE.findall(run)) > LEAST_CHANGES * len(run) for run in RUN.findall(value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_ENTROPY


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind's place in KINDS, value) of all base findings and candidates, by start and kind."""
    found = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    base = sorted(found)
    for m in CANDIDATE.finditer(text):
        if _random_looking(m[0]) and not any(s < m.end() and m.start() < e for s, e, *_ in base):
            found.append((m.start(), m.end(), 3, m[0]))
    return sorted(found)


def is_secret(kind: int, value: str) -> bool:
    """Whether a finding is to be masked."""
    return KINDS[kind] in ("access", "owned") or KINDS[kind] == "assign" and _random_looking(value)


SPANS = "array<struct<start:int,end:int,kind:int,value:long,secret:boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.int64()),
                                     ("secret", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_slices(batches, "text"):
        spans = [[{"start": s, "end": e, "kind": k, "value": xxhash.xxh64_intdigest(v) - (1 << 63), "secret": is_secret(k, v)}
                  for s, e, k, v in find_spans(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _ARROW_SPANS)],
                                         [*batch.schema.names[:-1], "spans"])


def scan_secrets(spark: SparkSession, docs: DataFrame, repository: F.Column, owner: F.Column, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(id, key, spans) of every text; ``key`` is the text's hash.  Each span has
    start, end (code points, end exclusive), kind (a place in KINDS), live, and secret
    if it is to be masked."""
    rows = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("key"),
                       repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
                       F.col(text).alias("text"))
    found = stage(spark, rows.mapInArrow(_scan, f"id long, key long, repository string, owner string, spans {SPANS}")
                  .withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    spans = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn(
        "value", F.col("span.value"))
    # Distinct places first, so that a value copied everywhere is reduced before it is counted.
    places = spans.select("value", F.coalesce("repository", F.lit("")).alias("repository"),
                          F.coalesce("owner", F.lit("")).alias("owner")).distinct()
    spread = stage(spark, places.groupBy("value").agg(F.countDistinct("owner").alias("owners"),
                                                      F.countDistinct("repository").alias("repositories")), "secret-owners")
    live = (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= 2 * MAX_OWNERS)
    judged = (spans.join(spread, on="value").withColumn("live", live)
              .where((F.col("span.kind") < KINDS.index("owned")) | F.col("live")).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "live", "span.secret"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean,secret:boolean>>")
    return found.select("row", "id", "key").join(judged, on="row", how="left").select(
        "id", "key", F.coalesce("spans", none).alias("spans"))


def mask(text: str, spans: list[dict]) -> str:
    """The text with a mark in place of each stretch that spans cover."""
    out, at = [], 0
    for span in spans:
        start, end = max(span["start"], at), span["end"]
        if end > at:
            out.append(text[at:start])
            if start == span["start"]:
                out.append("[SECRET]" if span["live"] else "[EXAMPLE-SECRET]")
            at = end
    return "".join(out) + text[at:]


def mask_secrets(spark: SparkSession, docs: DataFrame, repository: F.Column, owner: F.Column, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` with all secrets masked; other columns and clean texts stay as they are."""
    spans = (scan_secrets(spark, docs, repository, owner, id, text)
             .select("id", "key", F.filter("spans", lambda s: s["secret"]).alias("spans")).where(F.size("spans") > 0)
             .dropDuplicates(["id", "key"]).select(F.struct("id", "key", "spans").alias(mark := free_name(docs, "secrets"))))
    same = F.col(id).cast("long").eqNullSafe(F.col(f"{mark}.id")) & (F.xxhash64(text) == F.col(f"{mark}.key"))

    @F.pandas_udf("string")
    def masked(texts, found):
        return texts.combine(found, lambda t, s: t if s is None else mask(t, s))

    dirty = F.when(F.col(mark).isNotNull(), masked(F.col(text), F.col(f"{mark}.spans"))).otherwise(F.col(text))
    return docs.join(spans, same, "left").withColumn(text, dirty).select(docs.columns)
