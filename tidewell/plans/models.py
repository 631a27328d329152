"""Response models: score how likely a campaign send is followed by activity.

Training rows are the labelled datasets of :mod:`tidewell.plans.campaign`
restricted to sends with a profile. Features are what was known when the
send was planned: the trailing send and click counts and the profile
attributes (dates become day distances to the send). Click flags and the
surrounding frames are left out, since they see the send day and later.

Rows with ``rand_index < 0.8`` train a gradient-boosted tree classifier
(Spark ML, distributed); the rest are scored. Because ``rand_index`` is a
hash of the message id, the split is repeatable and repeated sends land
on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans import campaign as cp
from tidewell.plans.campaign_jobs import DEFAULT_RUN, _inputs
from tidewell.session import shared_root

TRAIN_SHARE = 0.8

NUMERIC_FEATURES = [
    "trailing_sends", "trailing_clicks", "registered_days", "active_7d", "active_30d", "active_90d",
    "car_days", "purchase_price", "is_new", "age", "is_staff", "is_whitelist", "wallet_open",
    "pick_prob", "pick_rank", "vehicle_age", "vehicle_value",
]
# Profile dates enter as day distances to the send date.
DATE_FEATURES = ["last_active_date", "create_date", "policy_start", "policy_end", "birth_date"]
CATEGORICAL_FEATURES = [
    "device_model", "os_type", "device_brand", "active_cycle", "recent_city", "department",
    "phone_province", "vehicle_brand",
]
# Stand-in for missing numbers; trees split it off from real values.
MISSING = -1.0e9


def model_frame(rows: DataFrame) -> DataFrame:
    """Typed feature columns; missing numbers become a sentinel, text is trimmed and lower-cased."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"f_{c}") for c in NUMERIC_FEATURES]
    cols += [
        F.coalesce(F.datediff("send_date", c).cast("double"), F.lit(MISSING)).alias(f"f_{c}")
        for c in DATE_FEATURES
    ]
    cols += [F.coalesce(F.lower(F.trim(F.col(c))), F.lit("")).alias(f"c_{c}") for c in CATEGORICAL_FEATURES]
    return rows.select("*", *cols)


def encode_text_values(data: DataFrame, train: DataFrame, label: str, weight: float = 20.0) -> DataFrame:
    """Adds ``i_<column>`` for each text column: the mean label of its value among the training rows.

    Means of rare values are pulled towards the overall mean, as if ``weight`` more rows had it;
    unseen values get the overall mean. Any number of distinct values works.
    """
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    for c in CATEGORICAL_FEATURES:
        means = train.groupBy(f"c_{c}").agg(
            ((F.sum(label) + weight * overall) / (F.count(label) + weight)).alias(f"i_{c}"))
        data = data.join(means, f"c_{c}", "left").withColumn(f"i_{c}", F.coalesce(f"i_{c}", F.lit(overall)))
    return data


def response_pipeline(label: str, max_iter: int = 60, max_depth: int = 5, seed: int = 42) -> Pipeline:
    inputs = [f"f_{c}" for c in NUMERIC_FEATURES + DATE_FEATURES] + [f"i_{c}" for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(
        labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
        maxBins=64, stepSize=0.1, subsamplingRate=0.8, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_response_model(rows: DataFrame, label: str) -> tuple[PipelineModel, DataFrame]:
    """A model learned from all of ``rows`` (typed by :func:`model_frame`), and the rows it learned from."""
    train = rows.withColumn(label, F.col(label).cast("double")).checkpoint()
    return response_pipeline(label).fit(encode_text_values(train, train, label).checkpoint()), train


def train_and_score(rows: DataFrame, label: str, split_col: str = "rand_index") -> DataFrame:
    """Fit on ``split_col < 0.8`` and score the others: ``message_id, send_date, rand_index, label, score``.

    The labelled rows are checkpointed to the shared checkpoint folder
    once, so the indexer, the boosting rounds and the scoring read them
    back instead of recomputing the windows and joins each time, and a
    lost executor's share is reread rather than rebuilt.
    """
    shared_root(rows.sparkSession)
    data = model_frame(rows.where(F.col("snapshot_date").isNotNull())).withColumn(
        label, F.col(label).cast("double")
    ).checkpoint()
    data = encode_text_values(data, data.where(F.col(split_col) < TRAIN_SHARE), label).checkpoint()
    train = data.where(F.col(split_col) < TRAIN_SHARE)
    test = data.where(F.col(split_col) >= TRAIN_SHARE)
    model = response_pipeline(label).fit(train)
    scored = model.transform(test)
    return scored.select(
        "message_id", "send_date", "rand_index",
        F.col(label).cast("int").alias(label),
        vector_to_array("probability")[1].alias("score"),
    )


def train_same_day_model(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Score test sends for same-day activity after training on the rest."""
    rows = cp.same_day_response(*_inputs(spark, data_dir), run, ordered=False)
    return train_and_score(rows, "is_active")


def train_forward_model(spark: SparkSession, data_dir: str, run: cp.CampaignRun = DEFAULT_RUN) -> DataFrame:
    """Score test sends for activity within three days after training on the rest."""
    rows = cp.forward_response(*_inputs(spark, data_dir), run, ordered=False)
    return train_and_score(rows, "is_active_within")
