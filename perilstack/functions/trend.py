"""Straight-line trends fitted inside Spark.

``x`` is the 0-based position of a period within its series; the fit is ordinary least
squares in double precision with ``regr_slope`` / ``regr_intercept``, aggregated per
series. Fewer than two points give null coefficients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_trend_lines(series: DataFrame, keys: list[str], order: str, targets: list[str]) -> DataFrame:
    """Add ``<target>_fit``, the fitted value of each period, to every row of the series."""
    fits = linear_trends(series, keys, order, {name: F.col(name) for name in targets})
    fits = fits.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in fits.columns if c not in (*keys, "points")])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    x = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
    return series.withColumn("_x", x).join(fits, same).select(
        *series.columns, *[(F.col(f"{n}_slope") * F.col("_x") + F.col(f"{n}_intercept")).alias(f"{n}_fit") for n in targets]
    )


def linear_trends(series: DataFrame, keys: list[str], order: str, targets: dict[str, Column]) -> DataFrame:
    """Per series (``keys``, nulls one series each): points, and slope and intercept per target."""
    w = Window.partitionBy(*keys).orderBy(order)
    pts = series.select(
        *keys,
        (F.row_number().over(w) - 1).cast("double").alias("_x"),
        *[c.cast("double").alias(f"_y_{name}") for name, c in targets.items()],
    )
    aggs = [F.count(F.lit(1)).cast("int").alias("points")]
    for name in targets:
        y = F.col(f"_y_{name}")
        aggs.append(F.regr_slope(y, F.col("_x")).alias(f"{name}_slope"))
        aggs.append(F.regr_intercept(y, F.col("_x")).alias(f"{name}_intercept"))
    fitted = pts.groupBy(*keys).agg(*aggs)
    cols = [*keys, "points"]
    for name in targets:
        for part in ("slope", "intercept"):
            c = F.col(f"{name}_{part}")
            cols.append(F.when(F.col("points") >= 2, c).cast("double").alias(f"{name}_{part}"))
    return fitted.select(*cols)
