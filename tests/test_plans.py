"""Physical plans: pushdown, pruning, partial limits and no slow operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from paylens.plans import approx, metrics, milestones


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_status_filter_and_columns_reach_the_scan(spark, sf0001):
    text = plan(metrics.top_stores_query(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(status,accepted)" in text
    scan = text[text.index("staging_transactions.parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "card_number" not in read_schema and "product_name1" not in read_schema


def test_per_store_ranking_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(milestones.store_milestones_query(spark, sf0001))
    tree = text[: text.index("\n\n")]
    assert tree.count("WindowGroupLimit") == 4  # per device, then per store, each before and after its shuffle
    limit_lines = [i for i, line in enumerate(tree.splitlines()) if "WindowGroupLimit" in line]
    exchange_lines = [i for i, line in enumerate(tree.splitlines()) if "Exchange" in line]
    assert min(limit_lines) < min(exchange_lines) < max(limit_lines)


REPORTS = [name for name in dir(metrics) if name.endswith("_query") and getattr(metrics, name).__module__ == metrics.__name__]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_scan_once_and_reduce_before_they_shuffle(spark, sf0001, name):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        text = plan(getattr(metrics, name)(spark, sf0001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert text.count("staging_transactions.parquet") == 1  # subqueries included
    steps = {int(n): step for step, n in re.findall(r"^[^a-zA-Z(]*(?:\* )?([A-Z]\w+).*?\((\d+)\)$", text, re.M)}
    details = re.split(r"\n\n\n?(?=\((\d+)\) )", text)
    scan = next(int(n) for n, detail in zip(details[1::2], details[2::2]) if "staging_transactions.parquet" in detail)
    above = [steps[n] for n in sorted(steps) if n > scan]
    assert "Exchange" in above and "HashAggregate" in above[: above.index("Exchange")]
