"""Remove lines that recur across many sites: menus, licence notes, footers.

Each line is followed by its hash. A HyperLogLog sketch per hash collects the sites that
show the line; sketches merge as rows aggregate, so a line on every page of the corpus
costs one sketch per task. Where an estimate is too close to the threshold to trust, the
line's sites are counted exactly. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import store

#: A line on at least this many distinct sites is boilerplate.
LEAST_SITES = 10
#: Shorter lines stay. Menus and footers are short too, so only blank lines are left out.
LEAST_CHARS = 1
#: log2 of the sketch's registers; its relative error is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
#: Estimates within this many standard errors of the threshold are checked exactly.
ERRORS = 4


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _is_long(line: Column, least_chars: int) -> Column:
    return F.length(F.btrim(line, F.lit(" \t\r\f\v\u00a0"))) >= least_chars


def _keyed_lines(docs: DataFrame, text: str, least_chars: int, *others: Column) -> DataFrame:
    long = F.filter(F.split(text, "\n"), lambda line: _is_long(line, least_chars))
    return docs.select(*others, F.explode(F.transform(long, _line_key)).alias("line"))


def boilerplate_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    site: str = "source",
    text: str = "text",
    least_sites: int = LEAST_SITES,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """Hashes (`line`) of lines on at least `least_sites` distinct sites, with their `sites`.

    `sites` is the sketch's estimate, or the exact number where the estimate was near the
    threshold; `keeper` is the smallest document id that shows the line. Lines are compared
    without the spaces around them; lines of fewer than `least_chars` characters don't count,
    nor do blank ones. A null site counts as no site.
    """
    keyed = _keyed_lines(docs, text, least_chars, F.col(doc_id).alias("doc"), F.col(site).cast("string").alias("site"))
    estimates = keyed.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"), F.min("doc").alias("keeper")
    )
    error = ERRORS * 1.04 / 2 ** (LOG_REGISTERS / 2)
    wide = store(estimates.where(F.col("sites") >= int(least_sites * (1 - error))), "line-sites")
    near = wide.where(F.col("sites") <= least_sites * (1 + error) + 1).select("line")
    exact = keyed.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
    return wide.join(exact, "line", "left").select("line", "keeper", F.coalesce("exact", "sites").alias("sites")).where(F.col("sites") >= least_sites)


def remove_boilerplate(
    docs: DataFrame,
    doc_id: str = "doc_id",
    site: str = "source",
    text: str = "text",
    least_sites: int = LEAST_SITES,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """The documents without their boilerplate lines, with `lines_removed` added.

    The document with the smallest id keeps a line, so text that was copied to many sites
    stays in the corpus once. Every row stays, even where no line is left; the other columns
    are untouched, and a column called `lines_removed` is replaced. A null text stays null.
    Rows that repeat an id lose the same lines.
    """
    found = boilerplate_lines(docs, doc_id, site, text, least_sites, least_chars)
    shown = _keyed_lines(docs, text, least_chars, F.col(doc_id).alias("doc")).join(store(found, "boilerplate"), "line")
    removable = (
        shown.where(~F.col("doc").eqNullSafe(F.col("keeper"))).groupBy("doc").agg(F.collect_set("line").alias("removable_lines"))
    )
    kept = docs.drop("lines_removed")
    joined = kept.join(removable, kept[doc_id].eqNullSafe(removable["doc"]), "left")
    lines = F.split(kept[text], "\n")
    stays = lambda line: ~F.array_contains("removable_lines", _line_key(line)) | ~_is_long(line, least_chars)
    left = F.filter(lines, stays)
    touched = F.col("removable_lines").isNotNull()
    return joined.select(
        *[F.when(touched, F.array_join(left, "\n")).otherwise(kept[c]).alias(c) if c == text else kept[c] for c in kept.columns],
        F.when(touched, F.size(lines) - F.size(left)).otherwise(0).cast("long").alias("lines_removed"),
    )
