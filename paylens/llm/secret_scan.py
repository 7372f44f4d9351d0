"""Find credentials in text, and tell live-looking ones from examples by who else has them.

Three patterns always count as findings: assignments to names such as `password`, access
keys, and long hexadecimal strings. Other long random-looking strings are candidates. A
candidate's hash is followed through the whole corpus: a string that many owners hold in
texts of their own was copied from a manual or a template, while one that only a few hold, or
that only copies of the same text spread, is likely live.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import store

#: Each kind with its pattern, the group that is measured, and that group's least length.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", re.A, 0, 16),
    "hex": (r"[0-9a-f]{32,}", re.A, 0, 32),
}
#: Order of findings that start at the same character.
KINDS = ("assign", "access", "hex", "owned")
#: Long strings without spaces that mix digits, capitals and small letters.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: A letter or digit that doesn't go on from the one before it as in a word. Random strings have
#: one at nearly every second character, addresses, paths and headings at few.
BREAK = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"
#: Least share of such characters in a candidate.
LEAST_BREAKS = 0.25
#: A candidate that more owners than this hold in different texts is a copied example.
MOST_OWNERS = 5

SPAN = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("end", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def scan_text(text: str | None) -> list[tuple[int, int, int, str]]:
    """Start, rank in KINDS, end and secret value of each finding and candidate, in code points."""
    found = []
    for rank, (pattern, group, least) in enumerate(_COMPILED):
        for m in pattern.finditer(text or ""):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, m.end(), m[group]))
    known, at, reach = sorted((start, end) for start, _, end, _ in found), 0, 0
    for m in _CANDIDATE.finditer(text or ""):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        value = m[0]
        mixed = any("0" <= c <= "9" for c in value) and value.lower() != value and value.upper() != value
        if mixed and reach <= m.start() and len(_BREAK.findall(value)) >= LEAST_BREAKS * len(value):
            found.append((m.start(), len(_COMPILED), m.end(), value))
    return sorted(found)


_COMPILED = [(re.compile(pattern, flags), group, least) for pattern, flags, group, least in PATTERNS.values()]
_CANDIDATE, _BREAK = re.compile(CANDIDATE), re.compile(BREAK)


def find_secrets(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    owner: str | Column = "source",
    repository: str | Column = "source",
    most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """One row per document: `doc_id` and its `secrets` in order of their start.

    A secret has `kind`, `start`, `end` (code points, end exclusive), and the numbers of
    `owners` and `repositories` that hold its value. Findings of the three fixed patterns
    always stay, and `copied` says that more than `most_owners` hold the value in different
    texts; candidates stay, as kind `owned`, only where they are not copied. A text that several
    owners hold speaks for one of them, the one with its smallest document id.

    A null text has no secrets. A null owner or repository counts as one of its own kind.
    Repeated documents each keep their row. Values never leave the scan: only their hashes do.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.col(owner) if isinstance(owner, str) else owner).cast("string").alias("owner"),
        (F.col(repository) if isinstance(repository, str) else repository).cast("string").alias("repository"),
        F.xxhash64(text).alias("content"),
        F.col(text).alias("text"),
    )
    schema = T.StructType([f for f in rows.schema.fields if f.name != "text"] + [T.StructField("found", T.ArrayType(SPAN))])
    hidden = F.transform("found", lambda s: s.withField("value", F.sha2(s["value"], 256)))
    scanned = rows.mapInArrow(_scan, schema).withColumn("found", hidden).withColumn("row", F.monotonically_increasing_id())
    scanned = store(scanned, "secret-spans")

    spans = scanned.where(F.size("found") > 0).select("row", "doc_id", "owner", "repository", "content", F.explode("found").alias("span"))
    # a value that a whole corpus repeats comes down to one row per holder before it is counted
    held = spans.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.count("*").alias("times"))
    spread = held.groupBy("value").agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories")
    )
    first = spans.groupBy(F.col("span.value").alias("value"), "content").agg(F.min(F.struct("doc_id", "owner")).alias("first"))
    authors = first.groupBy("value", "first.owner").agg(F.count("*").alias("texts")).groupBy("value").agg(F.count("*").alias("authors"))
    spread = spread.join(authors, "value")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.rank") + 1)
    judged = (
        spans.join(store(spread, "secret-spread"), F.col("span.value") == F.col("value"))
        .withColumn("copied", F.col("authors") > most_owners)
        .where((kind != "owned") | ~F.col("copied"))
        .select("row", F.struct("span.start", "span.rank", kind.alias("kind"), "span.end", "owners", "repositories", "copied").alias("s"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("s")).alias("secrets"))
    )
    none = F.array().cast(judged.schema["secrets"].dataType)
    return scanned.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("value", pa.string())])
    )
    for batch in batches:
        texts = batch.column("text")
        found = [[dict(zip(("start", "rank", "end", "value"), s)) for s in scan_text(t.as_py())] for t in texts]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found, kind)], names=[*kept, "found"])


def secret_report(found: DataFrame) -> DataFrame:
    """Per document, counts by fixed pattern, a digest of their places, and every place as text."""
    kinds = list(PATTERNS)
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    fixed = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(F.array_join(F.transform(fixed, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["copied"])).cast("long").alias("n_copied"),
    )
