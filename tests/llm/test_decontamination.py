"""Benchmark matches against a word-by-word search."""

import hashlib
import random
import re

from paylens.llm.decontamination import benchmark_matches, contamination_report, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        for j in range(len(theirs) - size + 1 if theirs else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == theirs[j : j + size]:
                    hit |= {*range(i, i + size)}
                    found.add(str(item_id))
    names = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def make_rows():
    """Made-up texts from few words, so that many windows meet."""
    draw = random.Random(5)
    text = lambda n, few=3: " ".join(draw.choice(["Ab", "ab", "é1", "x_y", "q", "Zz-"][:few]) for _ in range(n))
    items = [(k, text(draw.choice([1, 4, 9, 10, 11, 30]), 6)) for k in range(2, 14)] + [(14, None), (15, "?!"), (16, "rare pair")]
    docs = [(k, text(draw.choice([0, 3, 12, 60]), draw.choice([2, 6]))) for k in range(60)]
    docs += [(60, None), (61, ""), (62, f"{text(5)}\n{items[3][1]} {text(5)}"), (63, "a rare\tPAIR."), (64, "a rare pairing"), (64, "a rare pairing")]
    docs.append((65, "word " * 3_000 + items[9][1]))
    return docs, items


def test_report_equals_a_search_word_by_word(spark):
    docs, items = make_rows()
    docs, items = docs, [i for i in items if len(words(i[1])) != 1]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, overlap string").repartition(3)
    found = contamination_report(benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")))
    assert sorted(map(tuple, found.collect())) == sorted((i, *expected(t, items)) for i, t in docs)


def test_items_in_several_blocks_give_the_same_report(spark):
    docs, items = make_rows()
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole, blocks = (contamination_report(benchmark_matches(docs, items, item_bytes=n)) for n in (1 << 20, 100))
    assert sorted(whole.collect()) == sorted(blocks.collect())


def test_longest_match_has_its_place(spark):
    item = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, f"before it {item} after"), (2, " ".join(item.split()[3:18]))], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(m) for m in r["overlap"]["matches"]] for r in found] == [[("7", 2, 25)], [("7", 0, 15)]]


def test_removal_keeps_clean_rows_as_they_are(spark):
    item = " ".join(f"w{k}" for k in range(12))
    rows = [(1, item, "a"), (2, "clean text", None), (2, "clean text", None), (None, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(map(str, remove_contaminated(docs, items).collect())) == sorted(map(str, docs.collect()[1:]))
    assert remove_contaminated(docs, items.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), items).count() == 0
