"""Forecasts of each hour from a least-squares line through all hours before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_hours(hours: DataFrame, least: int = 24) -> DataFrame:
    """``hour_start, training_hours, forecast, y`` of each hour with an ``x``, from earlier hours with both ``x`` and ``y``.

    The line comes from running sums of moments: within each day, and over the
    days before it, so that no task holds more than a day's hours or one row a day.
    Without ``least`` earlier hours, or if all their ``x`` are equal, there is no
    forecast.
    """
    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    moments = {"n": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}
    rows = hours.withColumn("day", F.to_date("hour_start")).select("*", *[F.when(known, v).alias(f"m_{k}") for k, v in moments.items()])
    folds = {**{f"m_{k}": F.sum for k in moments}, "low": F.min, "high": F.max}
    rows = rows.withColumn("low", F.when(known, F.col("x"))).withColumn("high", F.when(known, F.col("x")))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("day").agg(*[f(c).alias(c) for c, f in folds.items()])
    days = days.select("day", *[f(c).over(before(Window.orderBy("day"))).alias(f"{c}_days") for c, f in folds.items()])
    in_day = before(Window.partitionBy("day").orderBy("hour_start"))
    rows = rows.select("hour_start", "day", "x", "y", *[f(c).over(in_day).alias(f"{c}_day") for c, f in folds.items()]).join(days, "day")

    def total(moment: str):
        return F.coalesce(f"m_{moment}_day", F.lit(0.0)) + F.coalesce(f"m_{moment}_days", F.lit(0.0))

    rows = rows.select("hour_start", "x", "y", *[total(k).alias(f"s_{k}") for k in moments],
                       F.least("low_day", "low_days").alias("low"), F.greatest("high_day", "high_days").alias("high"))
    n, sx, sy, sxx, sxy = (F.col(f"s_{k}") for k in moments)
    slope = (n * sxy - sx * sy) / F.nullif(n * sxx - sx * sx, F.lit(0.0))
    forecast = F.when((n >= least) & (F.col("low") < F.col("high")), sy / n + slope * (F.col("x") - sx / n))
    return rows.where("x is not null").select("hour_start", n.cast("bigint").alias("training_hours"), forecast.alias("forecast"), "y")
