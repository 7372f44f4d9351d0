"""Fixed schemas of the extracts, the fact table, the milestone table and the marts.

Every column is nullable: the extracts are dirty and the jobs must keep NULLs as they
come. Column order matters for CSV, which binds fields by position.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

STORES = _schema(
    ("id", LONG),
    ("name", STR),
    ("address", STR),
    ("city", STR),
    ("country", STR),
    ("created_at", TS),
    ("typology", STR),
    ("customer_id", LONG),
)

DEVICES = _schema(
    ("id", LONG),
    ("type", INT),
    ("store_id", LONG),
)

TRANSACTIONS = _schema(
    ("id", LONG),
    ("device_id", LONG),
    ("product_name1", STR),
    ("product_sku", STR),
    ("product_name2", STR),
    ("amount", INT),
    ("status", STR),
    ("card_number", STR),
    ("cvv", INT),
    ("created_at", TS),
    ("happened_at", TS),
)

BATCHES = T.StructType(TRANSACTIONS.fields + [T.StructField("batch_date", DATE, True)])

STORE_REVISIONS = T.StructType(STORES.fields + [T.StructField("revised_at", TS, True)])

# A store row with the time for which it held; both ends of a plain extract's rows are open.
STORE_VERSIONS = T.StructType(STORES.fields + [T.StructField("valid_from", TS, True), T.StructField("valid_to", TS, True)])

# The fact table, one row per transaction id. The two sensitive columns sit between
# the status and the SKU; the public form leaves them out.
FACT = _schema(
    ("transaction_id", LONG),
    ("device_id", LONG),
    ("store_id", LONG),
    ("customer_id", LONG),
    ("device_type", INT),
    ("store_name", STR),
    ("store_type", STR),
    ("store_country", STR),
    ("store_created_at", TS),
    ("transaction_created_at", TS),
    ("transaction_happened_at", TS),
    ("transaction_amount", INT),
    ("transaction_status", STR),
    ("card_number", STR),
    ("cvv", INT),
    ("product_sku", STR),
    ("product_name1", STR),
    ("product_name2", STR),
)

SENSITIVE_COLUMNS = ("card_number", "cvv")

FACT_PUBLIC = T.StructType([f for f in FACT.fields if f.name not in SENSITIVE_COLUMNS])

# The three fact columns an upsert may rewrite.
UPDATABLE_COLUMNS = ("transaction_created_at", "transaction_amount", "transaction_status")

MILESTONES = _schema(
    ("customer_id", LONG),
    ("store_id", LONG),
    ("first_transaction_at", TS),
    ("fifth_transaction_at", TS),
    ("days_to_5_transactions", INT),
)

EXTRACT_SCHEMAS = {
    "staging_stores": STORES,
    "staging_devices": DEVICES,
    "staging_transactions": TRANSACTIONS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
