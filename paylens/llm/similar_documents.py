"""Join documents whose sets of word shingles are similar, and name their groups.

Similar sets of similar size differ in few elements. So the elements are dealt by hash into
more partitions than two linked sets can have differences, and at least one filled partition
is the same in both: the subsets of partitions that must match are single ones, which costs
the fewest signatures. Sets of neighbouring sizes use the same number of partitions.

Documents that share signatures are only candidates, and only if they share as many as linked
sets must. Each is compared with the smallest document of its signatures, which settles groups
of copies with a few comparisons a copy; what then still shares enough signatures across two
groups is compared with one document of the larger group, and at last pair by pair. There each
document leaves out its most frequent signatures, as many as still leave one in common with any
linked set. Every pair must also pass a comparison of parity bits before texts are moved.

Links never leave a group, so each document's links are counted within its group. A large group
is dealt into blocks that meet in pairs, and no pair of documents is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import store
from paylens.llm.words import NOT_SPACE, mix, slices, split_words, text_blocks

SHINGLE = 5
#: Two sets are linked if 100 * common elements >= PERCENT * all elements.
PERCENT = 80
#: 64-bit words of parity bits for each set: an element flips one bit, so two sets differ in no
#: fewer elements than their bits do.
PARITY_WORDS = 8
#: Text whose shingles a task holds at once.
BLOCK_BYTES = 2 << 20
#: Ids up to this number are broadcast to pick their documents before texts are shuffled.
BROADCAST_IDS = 1_000_000

#: Distinct sets, and shingles, of a block when the links of a large group are counted.
BLOCK_SETS, BLOCK_SHINGLES = 256, 400_000

#: Sets are classed by size: class c holds the sizes from SIZES[c] to below SIZES[c + 1].
SIZES = [1]
while SIZES[-1] < 1 << 40:
    SIZES.append(-(-SIZES[-1] * 3 // 2))
SIZES = np.array(SIZES)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ordered by both, and the set size of each text.

    A text of fewer words than a shingle has is one shingle itself; without words it has none.
    """
    words = split_words(texts, NOT_SPACE, lower=True)
    starts, hashes = words.windows(SHINGLE)
    owner = words.texts[starts]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == length)
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, words.hash_windows(words.first[short], length)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    return owner, hashes, np.bincount(owner, minlength=len(texts))


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.add.at(out, owner, values)
    return out


def parity_bits(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """PARITY_WORDS words for each of the `n` sets, one set after the other."""
    bits, hashes = np.zeros(n * PARITY_WORDS, np.uint64), mix(hashes)
    word = owner * PARITY_WORDS + ((hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (hashes & np.uint64(63)))
    return bits


def signatures(
    owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and signature of every filled partition of every set, and how many a linked set shares at least.

    A set also takes part in the next size class if a linked set can lie there. One difference
    spoils one partition, so linked sets share all but as many as they can have differences. A
    set that fills no more partitions than that gets one signature for all such.
    """
    rate = (100 - percent) / (100 + percent)
    own, largest = np.searchsorted(SIZES, sizes, side="right") - 1, sizes * 100 // percent
    texts, keys, needs = [], [], []
    for step in (0, 1):
        size_class = own + step
        there = (sizes > 0) & (np.searchsorted(SIZES, largest, side="right") - 1 >= size_class)
        top = SIZES[size_class + 1] - 1
        most = np.floor(2 * top * rate + 1e-9)
        parts = np.where(there, np.ceil(most + 2 * np.sqrt(most) + 3), 0).astype(np.int64)
        offset = np.cumsum(parts) - parts
        mine = there[owner]
        slot = offset[owner[mine]] + ((hashes[mine] >> np.uint64(11)) % np.maximum(parts[owner[mine]], 1).astype(np.uint64)).astype(np.int64)
        total = _sums(slot, mix(hashes[mine]), int(parts.sum()))
        filled = np.flatnonzero(np.bincount(slot, minlength=len(total)))
        text = np.searchsorted(np.cumsum(parts), filled, side="right")
        texts.append(text)
        keys.append(mix(total[filled] + mix(((filled - offset[text]) * 64 + size_class[text]).astype(np.uint64))))
        differences = np.floor((sizes + np.minimum(top, largest)) * rate + 1e-9)
        need = (np.bincount(text, minlength=len(sizes)) - differences).astype(np.int32)
        needs.append(np.maximum(need[text], 1))
        few = np.flatnonzero(there & (need < 1))
        texts.append(few)
        keys.append(mix(size_class[few].astype(np.uint64)))
        needs.append(np.ones(len(few), np.int32))
    return np.concatenate(texts), np.concatenate(keys), np.concatenate(needs)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        owner, hashes, sizes = shingle_sets(block.column("text"))
        digests = [_sums(owner, mix(hashes ^ np.uint64(seed)), len(block)).view(np.int64) for seed in (1, 2)]
        bits = pa.array(parity_bits(owner, hashes, len(block)).view(np.int64))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * PARITY_WORDS, pa.int32()), bits)
        yield pa.record_batch([block.column("doc"), pa.array(sizes), *map(pa.array, digests), bits], names=["doc", "size", "digest", "check", "bits"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per signature and block, the smallest document for all others, and each other one with it."""
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        block = block.take(pc.sort_indices(block.column("doc")))
        docs = block.column("doc").to_numpy()
        owner, hashes, sizes = shingle_sets(block.column("text"))
        # of equal sets, the first stands for all
        digests = np.stack([sizes.astype(np.uint64), *(_sums(owner, mix(hashes ^ np.uint64(seed)), len(block)) for seed in (1, 2))], axis=1)
        stands = np.zeros(len(block), bool)
        stands[np.unique(digests, axis=0, return_index=True)[1]] = True
        mine = stands[owner]
        text, keys, needs = signatures(owner[mine], hashes[mine], np.where(stands, sizes, 0))
        order = np.lexsort((text, keys))
        text, keys, needs = text[order], keys[order], needs[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        leader = text[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        more = np.zeros(len(keys), bool)
        more[:-1] = first[:-1] & ~first[1:]
        order = np.argsort(text, kind="stable")  # repeated documents compress well in a shuffle
        columns = {"key": keys.view(np.int64), "doc": docs[text], "need": needs, "leader": docs[leader], "more": more}
        columns = {name: values[order] for name, values in columns.items()}
        yield from slices(pa.record_batch(columns | {"leader": pa.array(columns["leader"], mask=first[order])}))


def _candidates(rows: DataFrame) -> DataFrame:
    """Documents (`doc`) that share a signature (`key`) with others, each with a smaller or equal `leader`."""
    signed = rows.mapInArrow(_sign, "key long, doc long, need int, leader long, more boolean")
    # what a block settled stays where it is dealt; only a block's smallest documents meet by key
    settled = F.col("leader").isNotNull()
    dealt = signed.select(
        F.when(settled, F.xxhash64("key", "doc")).otherwise(F.col("key")).alias("meet"), F.when(settled, F.col("key")).alias("key"), "doc", "need", "leader", "more"
    )
    same = Window.partitionBy("meet")
    asked = dealt.withColumns({"least": F.min("doc").over(same), "n": F.count("*").over(same), "any": F.max("more").over(same)})
    shared = asked.where(settled | (F.col("n") > 1) | F.col("any"))
    return shared.select(F.coalesce("key", "meet").alias("key"), "doc", F.coalesce("leader", "least").alias("leader"), "need")


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose `doc` is among the ids, picked before any shuffle where the ids are few."""
    if ids.count() <= BROADCAST_IDS:
        return rows.join(F.broadcast(ids), "doc", "left_semi")
    return rows


def _near(a: Column, b: Column, percent: int) -> Column:
    """Whether sets with these sketches (`size`, `bits`) can be linked."""
    differ = sum(F.bit_count(a["bits"][k].bitwiseXOR(b["bits"][k])) for k in range(PARITY_WORDS))
    return (100 + percent) * F.greatest(differ, F.abs(a["size"] - b["size"])) <= (100 - percent) * (a["size"] + b["size"])


def _near_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs `a`, `b` whose sketches allow a link."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    return pairs.where(_near(F.col("a_sketch"), F.col("b_sketch"), percent)).select("a", "b")


def _linked(rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs `a`, `b` of documents whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            n = len(block)
            owner, hashes, sizes = shingle_sets(pa.concat_arrays([block.column("text").cast(pa.string()), block.column("other").cast(pa.string())]))
            order = np.lexsort((hashes, owner % n))
            row, hashes = (owner % n)[order], hashes[order]
            both = np.bincount(row[1:][(row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])], minlength=n)
            linked = 100 * both >= percent * (sizes[:n] + sizes[n:] - both)
            yield block.select(["a", "b"]).filter(pa.array(linked))

    texts = _with_ids(rows, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
    left = pairs.join(texts.withColumnsRenamed({"doc": "a", "text": "other"}), "a")
    return left.join(texts.withColumnRenamed("doc", "b"), "b").select("a", "b", "text", "other").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Per linked document (`doc`), the smallest document (`component`) that links lead to.

    Every round takes the least label among neighbours and then follows that label's own, so
    the rounds grow with the logarithm of a chain's length.
    """
    both = store(links.union(links.select("b", "a")).distinct(), "neighbours")
    labels = store(both.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["doc"]).groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near, labels["doc"] == near["a"]).select("doc", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("doc").alias("via"), F.col("component").alias("beyond"))
        after = store(better.join(jump, "via").select("doc", "old", F.least("via", "beyond").alias("component")), "labels")
        if after.where(F.col("old") != F.col("component")).isEmpty():
            return after.select("doc", "component")
        labels = after.select("doc", "component")


def common_elements(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many elements each two of the `n` sets have in common."""
    _, column, often = np.unique(hashes, return_inverse=True, return_counts=True)
    owner, column = owner[often[column] > 1], column[often[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((n, width), np.float32)
        held[owner[here], column[here] - start] = 1
        both += held @ held.T
    return both


def _count_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per set (`first`) that is linked with different ones, the number of their documents (`others`).

    `sets` has a row for each distinct set: its first document, `size`, `copies` and `component`.
    """

    def count(group: pa.Table) -> pa.Table:
        group = group.take(np.unique(group.column("doc").to_numpy(), return_index=True)[1])  # ids can repeat
        n, block = len(group), group.column("block").to_numpy()
        owner, hashes, sizes = shingle_sets(group.column("text").combine_chunks())
        both = common_elements(owner, hashes, n).astype(np.int64)
        linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
        alone = group.column("low")[0] == group.column("high")[0]  # a block meets itself only here
        linked &= ~np.eye(n, dtype=bool) if alone else block[:, None] != block
        return pa.table({"first": group.column("doc"), "others": linked @ group.column("copies").to_numpy()})

    several = sets.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES)).alias("blocks")
    dealt = sets.join(several.select("component", blocks), "component").withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = store(met.select(F.col("first").alias("doc"), "component", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")), "sets-to-count")
    texts = _with_ids(rows, asked.select("doc").distinct()).join(asked, "doc")
    counted = texts.groupBy("component", "low", "high").applyInArrow(count, "first long, others long")
    return counted.groupBy("first").agg(F.sum("others").alias("others"))


def similar_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, count_links: bool = True
) -> DataFrame:
    """Per document `doc_id`, `n_shingles` (set size), `component_id` (smallest id of its group) and `n_links`.

    Documents are in one group if links lead from one to the other. `n_links` counts the other
    documents that one is linked with directly, copies included. Null and empty texts have
    no shingles and no links and are groups of their own. A repeated id should name equal rows,
    which get equal results and count as one document; a null id has a null group and no links.
    Without `count_links`, that column and the work for it are left out.
    """
    every = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    rows = every.where(F.col("doc").isNotNull())
    described = store(every.mapInArrow(_describe, "doc long, size long, digest long, check long, bits array<long>"), "shingle-sets", BLOCK_BYTES)
    sketches = described.where("doc is not null").select("doc", F.struct("size", "bits").alias("sketch")).dropDuplicates(["doc"])
    equal = described.where((F.col("size") > 0) & F.col("doc").isNotNull())
    first = store(equal.groupBy("size", "digest", "check").agg(F.min("doc").alias("first"), F.count_distinct("doc").alias("copies")), "equal-sets")
    stands = equal.join(first, ["size", "digest", "check"]).select("doc", "first").distinct()
    stands = store(stands.where(F.col("doc") != F.col("first")), "copies")

    def of_first(frame: DataFrame, column: str) -> DataFrame:
        known = stands.select(F.col("doc").alias(column), F.col("first").alias("_first"))
        return frame.join(known, column, "left").withColumn(column, F.coalesce("_first", column)).drop("_first")

    candidates = store(of_first(of_first(_candidates(rows), "doc"), "leader").where("doc is not null").distinct(), "candidates", BLOCK_BYTES)
    # a document meets one leader under some signatures and another one under others
    often = _often_together(candidates.where("doc != leader"), "doc", "leader", part=4)
    tried = store(_near_pairs(often, sketches, percent), "tried-pairs")
    links = store(_linked(rows, tried, percent), "links", BLOCK_BYTES)

    groups = components(links)
    mixed = _mixed_signatures(candidates.select("key", "doc", "need").distinct().withColumn("component", F.col("doc")), groups)
    # links between those groups, and which of them have become one since
    again, between, joined = mixed, links.limit(0), groups.limit(0)
    while True:
        heads = _near_pairs(_pairs_with_heads(again), sketches, percent)
        heads = store(heads.join(tried, ["a", "b"], "left_anti"), "tried-pairs")
        found = store(_linked(rows, heads, percent), "links", BLOCK_BYTES)
        tried, links = tried.unionByName(heads), links.unionByName(found)
        if found.isEmpty():
            break
        ends = _in_groups(_in_groups(found, "a", groups), "b", groups)
        between = between.unionByName(store(ends, "links-of-groups"))
        joined = components(between)
        again = _mixed_signatures(_under_joined_groups(mixed, joined), joined)
    across = _pairs_across(mixed, joined, sketches, percent)
    rest = store(across.join(tried, ["a", "b"], "left_anti"), "pairs-across")
    links = links.unionByName(store(_linked(rows, rest, percent), "links", BLOCK_BYTES))
    copies = stands.select(F.col("first").alias("a"), F.col("doc").alias("b"))
    groups = components(links.unionByName(copies))
    joined = described.join(groups, "doc", "left")
    found = [F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")]
    if not count_links:
        return joined.select(*found)
    sets = store(first.join(groups, F.col("first") == F.col("doc")).select("first", "size", "copies", "component"), "linked-sets")
    n_links = (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    counts = store(sets.join(_count_links(rows, sets, percent), "first", "left").select("first", n_links), "link-counts")
    counted = of_first(joined.withColumn("first", F.col("doc")), "first").join(counts, "first", "left")
    return counted.select(*found, F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _often_together(pairs: DataFrame, x: str, y: str, part: int = 1) -> DataFrame:
    """Pairs `a`, `b` that come with as many signatures (rows) as linked sets share at least, or a `part` of them."""
    counted = pairs.groupBy(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).agg(F.count("*").alias("n"), F.min("need").alias("need"))
    return counted.where(F.col("n") * part >= F.col("need")).select("a", "b")


def _in_groups(frame: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """The rows with the group that the document or earlier group in `column` belongs to in its place."""
    known = groups.select(F.col("doc").alias(column), F.col("component").alias("_group"))
    return frame.join(known, column, "left").withColumn(column, F.coalesce("_group", column)).drop("_group")


def _mixed_signatures(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Of the documents by signature, those whose signature has several groups so far, with their group.

    `main` is the group with the most documents under the signature, `head` its smallest one there.
    """
    placed = store(_in_groups(signed, "component", groups), "placed")
    largest = _largest_groups(placed).select("key", F.col("main.component").alias("main"), F.col("main.least").alias("head"), "often")
    return store(placed.join(largest, "key"), "mixed-signatures")


def _largest_groups(placed: DataFrame) -> DataFrame:
    """Per signature with several groups, the one with the most documents, and the number of all documents."""
    counted = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.min("doc").alias("least"))
    largest = F.max(F.struct("n", "component", "least")).alias("main")
    return counted.groupBy("key").agg(largest, F.count("*").alias("groups"), F.sum("n").alias("often")).where("groups > 1")


def _under_joined_groups(mixed: DataFrame, joined: DataFrame) -> DataFrame:
    """The documents of those signatures under which groups have become one.

    All other signatures would only lead to the pairs that they led to before.
    """
    now = joined.select(F.col("doc").alias("component"), F.col("component").alias("now"))
    met = mixed.join(now, "component").groupBy("key", "now").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    keys = met.where("low < high").select("key").distinct()
    return mixed.select("key", "doc", "need", "component").join(keys, "key", "left_semi")


def _pairs_with_heads(mixed: DataFrame) -> DataFrame:
    """For each document and large group that may be linked, the document of the group to try first."""
    met = mixed.where("component != main").groupBy("doc", "main", "head").agg(F.count("*").alias("n"), F.min("need").alias("need"))
    best = met.groupBy("doc", "main").agg(F.max_by("head", F.struct("n", "head")).alias("head"), F.sum("n").alias("n"), F.min("need").alias("need"))
    return best.where("n >= need").select(F.least("doc", "head").alias("a"), F.greatest("doc", "head").alias("b")).distinct()


def _pairs_across(mixed: DataFrame, joined: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs `a`, `b` in different groups so far that share a signature and whose sketches allow a link.

    Linked sets share at least `need` signatures, so one of them is left when each document
    gives up its `need` - 1 most frequent ones. What many documents have in common, such as a
    quoted passage, mostly goes that way. Only documents outside the main group of a signature
    look for partners, so a large group of copies isn't paired with itself. `joined` tells which
    groups have become one since the signatures were gathered.
    """
    frequent_first = Window.partitionBy("doc", "need").orderBy(F.desc("often"), "key")
    rare = mixed.withColumn("rank", F.row_number().over(frequent_first)).where("rank >= need").select("key", "doc", "component")
    rare = store(_in_groups(rare, "component", joined), "rare-signatures")
    rare = rare.join(_largest_groups(rare).select("key", F.col("main.component").alias("main")), "key")
    rare = store(rare.join(sketches, "doc"), "rare-signatures")
    asking = rare.where("component != main").select("key", F.col("doc").alias("x"), F.col("component").alias("own"), F.col("sketch").alias("x_sketch"))
    new = (F.col("own") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("x") < F.col("doc")))
    pairs = asking.withColumnRenamed("key", "same").join(rare, (F.col("same") == F.col("key")) & new & _near(F.col("x_sketch"), F.col("sketch"), percent))
    return pairs.select(F.least("x", "doc").alias("a"), F.greatest("x", "doc").alias("b")).distinct()


def remove_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents with the smallest id of their group, with the columns they came with.

    Of rows that repeat an id, one stays. Rows without an id stay.
    """
    groups = similar_groups(docs, doc_id, text, percent, count_links=False)
    stay = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_stays")).distinct()
    kept = docs.join(stay, docs[doc_id] == stay["_stays"]).drop("_stays").dropDuplicates([doc_id])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))
