"""Repurchase scores on months that the model hasn't seen."""

import datetime as dt

import numpy as np
from compare import data_dir
from pyspark.sql import functions as F

from starwright.plans.inputs import Inputs
from starwright.plans.repurchase import repurchase_scores

AS_OF = dt.date(2025, 7, 1)


def test_scores_beat_the_true_share(spark, fresh_warehouse):
    fact = Inputs(spark, data_dir("sf0.01")).gold("fact_sales")
    scores = {r.customer_id: r.score for r in repurchase_scores(fact, AS_OF).collect()}
    dates = fact.where("customer_id IS NOT NULL AND sls_order_dt IS NOT NULL").select("customer_id", "sls_order_dt").distinct().collect()
    assert set(scores) == {r.customer_id for r in dates if r.sls_order_dt < AS_OF} and len(scores) >= 1_000
    later = {r.customer_id for r in dates if AS_OF <= r.sls_order_dt < AS_OF + dt.timedelta(days=90)}
    score, outcome = np.array(list(scores.values())), np.array([c in later for c in scores], dtype=float)
    assert ((score >= 0) & (score <= 1)).all()
    assert np.mean((score - outcome) ** 2) < np.mean((outcome.mean() - outcome) ** 2)
    # Later sales change nothing.
    earlier = {r.customer_id: r.score for r in repurchase_scores(fact.where(F.col("sls_order_dt") < F.lit(AS_OF)), AS_OF).collect()}
    assert np.allclose([earlier[c] for c in scores], score)


def test_scores_without_a_past(spark):
    schema = "customer_id int, sls_order_dt date"
    assert repurchase_scores(spark.createDataFrame([], schema), AS_OF).count() == 0
    rows = [(1, dt.date(2025, 6, 30)), (1, None), (None, dt.date(2025, 1, 1)), (2, AS_OF)]
    assert [tuple(r) for r in repurchase_scores(spark.createDataFrame(rows, schema), AS_OF).collect()] == [(1, 0.5)]
