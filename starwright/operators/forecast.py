"""Per-series linear trend forecasts with Spark aggregates.

A least-squares line is fitted to each series from five sums (one
aggregation, map-side combined) and extended over the horizon. Series are
independent, so any number of them is handled by one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_trend_forecast(
    series: DataFrame, keys: Sequence[str], t: str, y: str, horizon: Sequence[int]
) -> DataFrame:
    """Forecast ``y`` at the time steps ``horizon`` for each key.

    Returns the keys, ``t`` (the forecast step), ``forecast`` and the fit's
    ``slope``, ``intercept`` and number of observations ``n``. A series with
    a single observation is forecast flat.
    """
    x, v = F.col(t).cast("double"), F.col(y).cast("double")
    fit = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(v).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * v).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.select(*keys, "n", slope.alias("slope"), "sx", "sy")
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    steps = fit.withColumn(t, F.explode(F.array(*[F.lit(int(h)) for h in horizon])))
    return steps.select(
        *keys,
        t,
        (F.col("intercept") + F.col("slope") * F.col(t)).alias("forecast"),
        "slope",
        "intercept",
        "n",
    )
