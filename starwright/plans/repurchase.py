"""How likely each customer is to order again soon, for marketing campaigns.

A logistic model learns from the past: what customers looked like one horizon
before the scoring date, and who of them ordered within it. It then scores the
customers as they look on that date. No later sale takes part.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans import silver
from starwright.plans.inputs import Inputs

HORIZON_DAYS = 90
# Past days within which order days are counted.
SPANS = (30, 90, 180, 365, 730)
FEATURES = ["recency", "tenure", "order_days", "pace", *[f"days_{n}" for n in SPANS]]


def customer_features(order_days: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with an order day before ``as_of``: how long ago the
    last and the first were, how many there were in all and lately, and how
    long the last is ago in units of the usual gap. Counts and days are logs."""
    day = F.col("sls_order_dt")
    ago = F.datediff(F.lit(as_of), day)
    recent = [F.log1p(F.count_if(ago <= n)).alias(f"days_{n}") for n in SPANS]
    gap = (F.max(ago) - F.min(ago) + HORIZON_DAYS) / F.count(F.lit(1))
    return (
        order_days.where(day < F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.log1p(F.min(ago)).alias("recency"),
            F.log1p(F.max(ago)).alias("tenure"),
            F.log1p(F.count(F.lit(1))).alias("order_days"),
            F.log1p(F.min(ago) / gap).alias("pace"),
            *recent,
        )
    )


def repurchase_scores(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """``customer_id`` and ``score``, the estimated probability of an order from
    ``as_of`` on within ``HORIZON_DAYS`` days, for every customer with an earlier
    order. Where the past shows only one outcome, or none, all get its share,
    drawn a little towards a half."""
    known = fact.where(F.col("customer_id").isNotNull() & (F.col("sls_order_dt") < F.lit(as_of)))
    # A customer with very many lines has few order days.
    order_days = known.select("customer_id", "sls_order_dt").distinct()
    cut = as_of - dt.timedelta(days=HORIZON_DAYS)
    returned = order_days.where(F.col("sls_order_dt") >= F.lit(cut)).select("customer_id", F.lit(1.0).alias("label")).distinct()
    past = customer_features(order_days, cut).join(returned, "customer_id", "left").fillna(0.0, ["label"])
    customers, buyers = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = customer_features(order_days, as_of)
    if not 0 < buyers < customers:
        return now.select("customer_id", F.lit((buyers + 1) / (customers + 2)).alias("score"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(assembler.transform(past).select("features", "label"))
    odds = sum((F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-odds))).alias("score"))


def run_customer_repurchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repurchase scores from the published fact as of the day that
    ``STARWRIGHT_SCORING_DATE`` names (by default the run date)."""
    named = os.environ.get("STARWRIGHT_SCORING_DATE")
    as_of = dt.date.fromisoformat(named) if named else silver.session_as_of(spark)
    return repurchase_scores(Inputs(spark, source_dir).gold("fact_sales"), as_of)
