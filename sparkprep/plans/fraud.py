"""Scores card transactions by how likely they are to be flagged as fraud."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.json import json_value
from sparkprep.functions.values import decimal_value
from sparkprep.plans.cards import first_received
from sparkprep.sources.parquet import read_table
from sparkprep.sources.storage import materialize

#: Places for segments and channels in the model, whatever their number.
HASHED = 1 << 12


def score_transactions(txns: DataFrame, label: str, learn: str) -> DataFrame:
    """Add ``fraud_score``, the estimated probability of ``label``, by a logistic regression on rows where ``learn`` is true.

    Value, segment and channel are what it knows of a transaction.  Where the rows to learn from are all of one label, or
    where there are none, every score is their share of flagged rows (0 without rows).
    """
    value = F.greatest(decimal_value("Transaction_Value"), F.lit(0.0))
    described = txns.withColumns({
        "_value": F.coalesce(F.log1p(value), F.lit(0.0)), "_without": value.isNull().cast("double"),
        "_segment": F.col("Transaction_Segment"), "_channel": json_value("meta", "$.channel"),
        "_label": F.col(label).cast("double"),
    })
    inputs = ["_value", "_without", "_segment", "_channel"]
    ready = FeatureHasher(inputCols=inputs, outputCol="_features", numFeatures=HASHED).transform(described)
    seen = ready.where(F.col(learn))
    share = seen.agg(F.avg("_label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return txns.withColumn("fraud_score", F.lit(share))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chance", regParam=1e-5).fit(seen)
    return model.transform(ready).select(*txns.columns, vector_to_array("_chance")[1].alias("fraud_score"))


def txn_fraud_scores(spark: SparkSession, data_dir: str, cutoff: str = "2016-10-01T00:00:00Z") -> DataFrame:
    """Every transaction received from ``cutoff`` on, with its fraud score learned from those before it, and whether it was
    flagged.  Transactions count once, as first received."""
    txns = read_table(spark, data_dir, "card_txns").select(
        "Transaction_ID", "received_at", "Transaction_Value", "Transaction_Segment", "meta")
    flags = read_table(spark, data_dir, "fraud_flags").select("Transaction_ID").distinct().withColumn("_flag", F.lit(True))
    labelled = materialize(
        first_received(txns).join(flags, "Transaction_ID", "left").withColumn("flagged", F.coalesce("_flag", F.lit(False)))
        .withColumn("_earlier", F.col("received_at") < F.lit(cutoff).cast("timestamp")).drop("_flag"))
    scored = score_transactions(labelled, "flagged", "_earlier")
    return scored.where("not _earlier").select("Transaction_ID", "fraud_score", "flagged")
