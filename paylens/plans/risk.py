"""Refusal risk: learn which payments are likely to be refused and score held-out ones.

Rows are accepted or refused fact rows (status matched exactly); the label is `refused`.
Rows whose transaction id is divisible by `holdout_mod` are held out; the model learns
from the others only.

Features, all computed with DataFrame operations:
- hour of the payment and an amount bucket (deciles learned on training rows), one-hot,
  since refusals jump at night and for large amounts rather than rising smoothly;
- smoothed refusal rates of the row's device, store, owner and SKU, learned from training
  rows. A training row's own label is left out of its rates (leave-one-out), so the model
  cannot read its label back through them.

Rates are per-key aggregates joined back by key: one shuffle per key, sized by the number
of distinct keys, with adaptive execution broadcasting the small ones. The features are
computed once and stored in the shared folder. The classifier is Spark ML's logistic
regression, trained on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.plans.facts import transactions_flat_query
from paylens.session import fresh_dir

RATE_KEYS = ("device_id", "store_id", "customer_id", "product_sku")
SMOOTHING = 20.0
FEATURE_COLUMNS = ("transaction_id", "label", "held_out", "hour", "amount", "amount_missing", *[f"{k}_rate" for k in RATE_KEYS])


def labeled_rows(fact: DataFrame, holdout_mod: int = 5) -> DataFrame:
    rows = fact.where(F.col("transaction_status").isin("accepted", "refused"))
    return rows.select(
        "transaction_id",
        *RATE_KEYS,
        "transaction_amount",
        "transaction_happened_at",
        (F.col("transaction_status") == "refused").cast(T.DoubleType()).alias("label"),
        ((F.col("transaction_id") % holdout_mod) == 0).alias("held_out"),
    )


def _with_rates(rows: DataFrame, train: DataFrame) -> DataFrame:
    prior = train.agg(F.avg("label")).scalar()
    out = rows
    for key in RATE_KEYS:
        stats = train.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_bad"))
        out = out.join(stats, key, "left")
        own = F.when(~F.col("held_out"), F.col("label")).otherwise(F.lit(0.0))
        own_n = F.when(~F.col("held_out"), F.lit(1.0)).otherwise(F.lit(0.0))
        n = F.coalesce(F.col("_n"), F.lit(0)) - own_n
        bad = F.coalesce(F.col("_bad"), F.lit(0.0)) - own
        rate = (bad + prior * SMOOTHING) / (n + SMOOTHING)
        out = out.withColumn(f"{key}_rate", rate).drop("_n", "_bad")
    return out


def _features(rows: DataFrame) -> DataFrame:
    hour = F.coalesce(F.hour("transaction_happened_at"), F.lit(24)).cast(T.DoubleType())
    amount = F.coalesce(F.col("transaction_amount").cast(T.DoubleType()), F.lit(-1.0))
    return rows.withColumn("hour", hour).withColumn("amount", amount).withColumn(
        "amount_missing", F.col("transaction_amount").isNull().cast(T.DoubleType())
    )


def refusal_scores(fact: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """transaction_id and refusal_score (0 to 1) for every held-out row."""
    rows = labeled_rows(fact, holdout_mod)
    train_rows = rows.where(~F.col("held_out"))
    # stored, since each step of the fit and the scoring read it
    stored = fresh_dir(fact.sparkSession, "refusal-features")
    _features(_with_rates(rows, train_rows)).select(*FEATURE_COLUMNS).write.parquet(stored)
    data = fact.sparkSession.read.parquet(stored)
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    stages = [
        QuantileDiscretizer(inputCol="amount", outputCol="amount_bucket", numBuckets=10, handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["hour", "amount_bucket"], outputCols=["hour_vec", "amount_vec"], handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["hour_vec", "amount_vec", "amount_missing", *[f"{k}_rate" for k in RATE_KEYS]],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "transaction_id", vector_to_array("probability")[1].alias("refusal_score")
    )


def refusal_risk_model_query(spark: SparkSession, root: str) -> DataFrame:
    return refusal_scores(transactions_flat_query(spark, root))
