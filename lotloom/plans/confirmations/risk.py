"""Predict which order-days the ERP is likely to reject, using its past responses as training data."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    exp,
    lit,
    posexplode,
    transform,
)

from lotloom.functions.text import map_codes
from lotloom.functions.times import parse_day
from lotloom.operators.picking import deduplicate_keep_first
from lotloom.plans.confirmations.ledger import (
    ACCEPTED,
    EXEC_TYPE_ADD,
    ORDER_DAY_KEY,
    REJECTED,
)
from lotloom.plans.production.usage import REWORK
from lotloom.storage import materialize

# Additive smoothing: each feature combination in the training data gets this extra weight for both labels. This
# keeps the coefficients finite when a feature has only been observed with one label.
_PRIOR_WEIGHT = 0.5


def build_risk_features(ops: DataFrame) -> DataFrame:
    """Build ``signs`` for each order-day: an array of binary features that mirror manual pre-posting checks."""
    indicators = [
        array_contains(
            transform(
                "components", lambda component: component["material_lot"].isNull()
            ),
            True,
        ),
        col("rework_flag") == REWORK,
        (col("good_qty") < 0) | (col("scrap_qty") < 0),
    ]
    return ops.groupBy(*ORDER_DAY_KEY).agg(
        array(*((count_if(flag) > 0).cast("int") for flag in indicators)).alias("signs")
    )


def build_rejection_labels(ledger: DataFrame, client: str) -> DataFrame:
    """Label each order-day with whether the ERP ``rejected`` its first posting, or null if there was no response."""
    additions = ledger.filter(
        (col("client") == client) & (col("exec_type") == EXEC_TYPE_ADD)
    )
    rejected = map_codes("status", {REJECTED: True, ACCEPTED: False}).alias("rejected")
    posting_order = ["batch_id", "counter"]
    labels = additions.select(*ORDER_DAY_KEY, *posting_order, rejected)
    return deduplicate_keep_first(labels, ORDER_DAY_KEY, posting_order).drop(
        *posting_order
    )


def score_rejection_risk(
    ops: DataFrame, ledger: DataFrame, client: str, learn_before: date
) -> DataFrame:
    """Score the ``risk`` of order-days on or after ``learn_before`` with a logistic regression fit on earlier ones.

    Training rows are aggregated by feature combination, so the solver iterates over weighted counts, not raw rows.
    If there is no labelled training data, every risk defaults to 0.5.
    """
    order_days = materialize(
        build_risk_features(ops)
        .withColumn("is_earlier", parse_day("posting_date") < lit(learn_before))
        .dropna(subset="is_earlier")
        .join(build_rejection_labels(ledger, client), ORDER_DAY_KEY, "left")
    )
    training_df = order_days.filter("is_earlier").dropna(subset="rejected")
    label_weights = (
        count_if(col("rejected") == label) + _PRIOR_WEIGHT for label in (False, True)
    )
    weighted_df = training_df.groupBy("signs").agg(
        array(*label_weights).alias("weights")
    )
    features = array_to_vector(col("signs")).alias("features")
    scoring_df = order_days.filter(~col("is_earlier"))
    if training_df.isEmpty():
        return scoring_df.select(*ORDER_DAY_KEY, "rejected", lit(0.5).alias("risk"))
    model = LogisticRegression(weightCol="weight").fit(
        weighted_df.select(features, posexplode("weights").alias("label", "weight"))
    )
    # Send only the coefficients to executors: the model's session is not serializable once it has observed a write.
    terms = (
        col("signs")[i] * coef
        for i, coef in enumerate(model.coefficients.toArray().tolist())
    )
    return scoring_df.select(
        *ORDER_DAY_KEY,
        "rejected",
        (1 / (1 + exp(-sum(terms, model.intercept)))).alias("risk")
    )
