"""Boilerplate lines against exact counts of sites."""

import random
from collections import defaultdict

from paylens.llm.site_boilerplate import remove_boilerplate


def expected(rows, least_sites, least_chars):
    sites, keeper = defaultdict(set), {}
    long = lambda line: len(line.strip(" ")) >= least_chars
    for doc_id, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None:
                sites[line.strip(" ")].add(site)
            if doc_id is not None:
                keeper[line.strip(" ")] = min(doc_id, keeper.get(line.strip(" "), doc_id))
    goes = lambda doc_id, line: long(line) and len(sites[line]) >= least_sites and keeper.get(line) != doc_id
    out = []
    for doc_id, text, site in rows:
        lines = None if text is None else text.split("\n")
        left = lines and [line for line in lines if not goes(doc_id, line.strip(" "))]
        out.append((doc_id, None if text is None else "\n".join(left), site, len(lines) - len(left) if lines else 0))
    return out


def test_lines_on_many_sites_go_from_all_but_the_first_document(spark):
    draw = random.Random(3)
    shared = [f"shared line number {k}" for k in range(12)]
    rows = []
    for i in range(400):
        lines = [f"own line of document {i}", "short"] + [s + " " * draw.choice([0, 1]) for k, s in enumerate(shared) if draw.random() < k / 12]
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines), f"site{min(int(draw.expovariate(0.2)), 30)}"))
    rows += [(500, None, "site1"), (501, "", None), (502, "\n\n" + shared[-1], None), (502, "\n\n" + shared[-1], None), (None, shared[-1], "x")]
    rows.append((503, "\n".join([shared[-1], *(f"long text, line {k}" for k in range(5000))]), "site2"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = remove_boilerplate(docs, least_sites=8, least_chars=10)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows, 8, 10)))


def test_short_lines_go_and_blank_ones_stay(spark):
    rows = [(i, f"Home\n\n\r\n \t\nLog in \nown {i}", f"site{i}") for i in range(12)] + [(20, "Home\nHelp", "site1"), (21, "Help", "site2")]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).orderBy("doc_id").collect()
    want = [(i, f"\n\r\n \t\nown {i}" if i else rows[0][1], f"site{i}", 2 if i else 0) for i in range(12)]
    assert found == [*want, (20, "Help", "site1", 1), (21, "Help", "site2", 0)]


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a", "s", "kept", 5)], "doc_id long, text string, source string, line string, lines_removed long")
    assert remove_boilerplate(docs).collect() == [(1, "a", "s", "kept", 0)]
    assert remove_boilerplate(docs.limit(0)).count() == 0
