"""The stateless job: load the three extracts, build the fact table from scratch and
answer the five questions, keeping nothing from earlier runs.

The fact table is written once and every answer reads the written copy, so the joins run
once per job rather than once per question, and the five answers start from a columnar
table with no lineage. Each run publishes a new version of every table (see
`TableStore`), which replaces the previous one for readers; card number and CVV never
reach a written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylens import schemas
from paylens.plans.facts import transactions_flat
from paylens.plans.metrics import avg_amount_by_segment, device_share, top_products, top_stores
from paylens.plans.milestones import avg_days_to_nth_truncated, store_milestones
from paylens.session import fresh_dir
from paylens.sources.store import TableStore
from paylens.sources.tables import Extracts, read_extracts

ANSWERS = {
    "top_10_stores": top_stores,
    "top_10_products": top_products,
    "avg_transaction_amount": avg_amount_by_segment,
    "transactions_per_device": device_share,
    "avg_time_to_5_transactions": lambda fact: avg_days_to_nth_truncated(store_milestones(fact)),
}


def full_refresh(spark: SparkSession, extracts: Extracts, out_root: str) -> TableStore:
    """Write the fact table and the five answers as a new version under `out_root`."""
    store = TableStore(spark, out_root)
    version = "v=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    fact = transactions_flat(extracts.transactions, extracts.devices, extracts.stores)
    stored = store.read_path(store.write(fact, "transactions", version), schemas.FACT_PUBLIC)
    for name, answer in ANSWERS.items():
        store.write(answer(stored), name, version)
    return store


def full_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the job on the extracts in `root` into a fresh folder; the written fact table."""
    store = full_refresh(spark, read_extracts(spark, root), fresh_dir(spark, "full_refresh"))
    return store.read("transactions", schemas.FACT_PUBLIC)
