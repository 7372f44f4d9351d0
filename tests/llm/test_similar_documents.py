"""Groups of similar documents against all pairs."""

import random

import numpy as np

from paylens.llm import similar_documents
from paylens.llm.similar_documents import SHINGLE, parity_bits, remove_similar, similar_groups


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = max(len(words) - SHINGLE + 1, 1) if words else 0
        sets[doc_id] = {tuple(words[i : i + SHINGLE]) for i in range(n)}
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    ids, links = sorted(sets), dict.fromkeys(sets, 0)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
                links[a] += 1
                links[b] += 1
    return sorted((d, len(s), find(d), links[d]) for d, s in sets.items())


def make_rows():
    draw = random.Random(8)
    word = lambda: f"W{draw.randrange(3000)}é"
    passage, rows = [word() for _ in range(25)], []
    for _ in range(60):
        words = [word() for _ in range(draw.choice([1, 3, 5, 6, 8, 10, 15, 30, 60, 200]))]
        if draw.random() < 0.3:
            words += passage
        for _ in range(draw.choice([1, 1, 2, 5, 12])):  # chains of small edits
            rows.append(" ".join(words))
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(words) + 1)
                words[at : at + draw.randrange(2)] = [word()] * draw.randrange(2)
    draw.shuffle(rows)
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    return rows + [(9001, None), (9002, ""), (9003, " \n"), (9004, rows[5][1].upper().replace("É", "é")), (9005, "long " * 40_000), (9006, "LONG " * 30_000)]


def test_groups_and_links_equal_those_of_all_pairs(spark, monkeypatch):
    rows = make_rows()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id long")
    for parts in (1, 6):
        monkeypatch.setattr(similar_documents, "BLOCK_SETS", 256 // parts**3)  # the second time, groups have several blocks
        assert sorted(map(tuple, similar_groups(frame.repartition(parts)).collect())) == expected(rows)


def test_later_rounds_look_only_at_signatures_that_still_have_several_groups(spark, monkeypatch):
    looked, first, due, find = [], [], [], similar_documents._mixed_signatures

    def counted(signed, groups):
        mixed = find(signed, groups)
        looked.append((signed.count(), mixed.count()))
        joined = dict(map(tuple, groups.select("doc", "component").collect()))
        if len(looked) == 1:
            first.extend(mixed.select("key", "component").collect())
        else:
            due.append(rows_under_joined_groups(first, joined))
        return mixed

    often = similar_documents._often_together
    monkeypatch.setattr(similar_documents, "_mixed_signatures", counted)
    monkeypatch.setattr(similar_documents, "_often_together", lambda *a, **b: often(*a, **b).limit(0))  # leaves all links to the rounds
    rows = make_rows()[::3]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), count_links=False)
    assert sorted(map(tuple, found.collect())) == [row[:3] for row in expected(rows)]
    assert len(looked) > 1
    assert looked[0][1] < looked[0][0]
    assert [later[0] for later in looked[1:]] == due


def rows_under_joined_groups(rows, joined):
    """How many of the rows have a signature with fewer groups than before."""
    before, after = {}, {}
    for key, group in rows:
        before.setdefault(key, set()).add(group)
        after.setdefault(key, set()).add(joined.get(group, group))
    return sum(len(after[key]) < len(before[key]) for key, _ in rows)


def test_one_more_link_does_not_bring_back_all_signatures(spark, monkeypatch):
    looked, find = [], similar_documents._mixed_signatures

    def counted(signed, groups):
        looked.append(signed.count())
        return find(signed, groups)

    often = similar_documents._often_together
    monkeypatch.setattr(similar_documents, "_mixed_signatures", counted)
    monkeypatch.setattr(similar_documents, "_often_together", lambda *a, **b: often(*a, **b).limit(0))  # leaves all links to the rounds
    rows = []
    for k in range(40):  # two texts that have most words in common; only the first two are linked
        words = [f"w{k}x{i}" for i in range(100)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[: 82 if k else 95] + [f"v{k}x{i}" for i in range(5 if k == 0 else 18)]))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), count_links=False)
    assert sorted(map(tuple, found.collect())) == [row[:3] for row in expected(rows)]
    assert len(looked) == 2 and 0 < looked[1] < looked[0] / 10


def test_one_document_of_each_group_stays(spark):
    rows = make_rows()[::4]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, key string")
    kept = remove_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, _, g, _ in expected(rows)})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs).collect()), key=str) == [(1, 1, 1, 0), (1, 1, 1, 0), (None, 0, None, 0), (None, 1, None, 0)]
    assert remove_similar(docs).count() == 3
    assert similar_groups(docs.limit(0)).count() == 0


def test_sets_differ_in_no_fewer_elements_than_their_parity_bits():
    rng = np.random.default_rng(3)
    for size, changed in ((1, 1), (40, 3), (900, 100), (5000, 5000)):
        pool = rng.integers(0, 1 << 63, size + changed).astype(np.uint64)
        sets = [pool[:size], pool[changed:]]
        bits = parity_bits(np.repeat([0, 1], [len(s) for s in sets]), np.concatenate(sets), 2).reshape(2, -1)
        differ = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        assert 0 < differ <= len(np.setxor1d(*sets))
