"""Passages removed against a search over all windows."""

import random

from paylens.llm.repeated_passages import COVER, PERIOD, remove_repeats


def expected(rows, window=13):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc_id is not None:
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for doc_id, text in rows:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone |= {*range(i, i + window)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_words_equal_a_search_over_all_windows(spark):
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(5000)}é"
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(300):
        words = [word() for _ in range(draw.randrange(40))]
        for p in draw.choices(passages, k=draw.randrange(3)):
            at, cut = draw.randrange(len(words) + 1), draw.randrange(3)
            words[at:at] = p[cut:]
        rows.append((i * 7 % 1000, draw.choice([" ", "\n", " \t"]).join(words)))
    rows += [(5001, rows[10][1]), (5002, rows[10][1]), (6000, None), (6001, ""), (6002, "x " * 40), (6003, "x " * 30 + "y"), (None, rows[10][1])]
    rows += [(6004, "same id " * 9), (6004, "same id " * 9), (6005, " ".join(f"n{k}" for k in range(60_000)) + " " + " ".join(passages[4]))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string")
    for parts in (1, 7):
        found = remove_repeats(frame.repartition(parts)).collect()
        assert sorted(map(tuple, found), key=str) == expected(rows)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
