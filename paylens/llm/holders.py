"""Which documents hold the same key, without gathering a key's documents anywhere.

A block of documents first settles its keys alone: of the documents that share one, only
that with the smallest id asks the rest of the corpus. A key that a third of all documents
hold thus comes to its task once per block, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.words import mix

#: `settled` lists the keys for which a smaller document of the same block was found.
HOLDERS = "key long, check int, doc long, many boolean, settled array<long>"


def block_holders(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Rows of HOLDERS for the keys of one block; equal keys have equal `checks` too.

    Rows are in order of their documents, which repeat and so compress well in a shuffle.
    """
    checks = (checks >> np.uint64(32)).astype(np.uint32).view(np.int32)
    order = np.lexsort((docs, checks, keys))
    keys, checks, docs = keys[order].view(np.int64), checks[order], docs[order]
    opens = np.ones(len(keys), bool)
    opens[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(keys)) - 1
    later = docs != np.repeat(docs[first], last - first + 1)
    later[1:] &= opens[1:] | (docs[1:] != docs[:-1])

    many = docs[first] != docs[last]
    order = np.argsort(docs[first], kind="stable")
    first, many = first[order], many[order]
    by_doc = np.flatnonzero(later)
    by_doc = by_doc[np.argsort(docs[by_doc], kind="stable")]
    owners, begins = np.unique(docs[by_doc], return_index=True)
    n, m = len(first), len(owners)
    offsets = np.concatenate([np.zeros(n + 1, np.int32), np.append(begins[1:], len(by_doc)).astype(np.int32)[:m]])
    settled = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[by_doc]), mask=pa.array(np.arange(n + m) < n))
    return pa.record_batch(
        {
            "key": np.concatenate([keys[first], mix(owners.view(np.uint64)).view(np.int64)]),
            "check": np.concatenate([checks[first], np.zeros(m, np.int32)]),
            "doc": np.concatenate([docs[first], owners]),
            "many": np.concatenate([many, np.zeros(m, bool)]),
            "settled": settled,
        }
    )


def shared_keys(holders: DataFrame, later_only: bool) -> DataFrame:
    """Per document (`doc`), the `keys` that another document holds, or only a smaller one."""
    same = Window.partitionBy("key", "check")
    first, last = F.min("doc").over(same), F.max("doc").over(same)
    held = F.col("doc") > first if later_only else (first != last) | F.max("many").over(same)
    known = F.when(F.col("settled").isNotNull(), F.col("settled")).when(held, F.array("key"))
    found = holders.select("doc", known.alias("keys")).where(F.col("keys").isNotNull())
    return found.groupBy("doc").agg(F.flatten(F.collect_list("keys")).alias("keys"))
