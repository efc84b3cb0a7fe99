"""Month and quarter calendars.

A calendar runs from the period of the earliest curated payment through the period of
``as_of``; it is empty when there is no payment or the first one is after ``as_of``.
Periods are generated with ``sequence`` on a single bound row (or per row of a small
key set for dense marts), so no cross join and no driver-side loop is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def as_ntz(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def period_start(d: Column, unit: str) -> Column:
    return F.trunc(d, "quarter" if unit == "quarter" else "month")


def period_starts(first: Column, as_of: Column, unit: str) -> Column:
    """Array of period start dates from ``first``'s period through ``as_of``'s; empty if none."""
    lo = period_start(first, unit)
    hi = period_start(as_of, unit)
    step = F.expr("INTERVAL 3 MONTHS") if unit == "quarter" else F.expr("INTERVAL 1 MONTH")
    return F.when(lo <= hi, F.sequence(lo, hi, step)).otherwise(F.array().cast("array<date>"))


def yearmonth(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("int")


def yearquarter(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def first_payment_date(payments: DataFrame) -> Column:
    """Scalar subquery: earliest non-null curated payment date."""
    return payments.agg(F.min("payment_date")).scalar()


def month_calendar(payments: DataFrame, as_of) -> DataFrame:
    bounds = payments.agg(F.min("payment_date").alias("first"))
    months = bounds.select(F.explode(period_starts(F.col("first"), as_date(as_of), "month")).alias("month_start"))
    return months.select(
        "month_start",
        F.last_day("month_start").alias("month_end"),
        yearmonth(F.col("month_start")).alias("yearmonth"),
    )


def quarter_calendar(payments: DataFrame, as_of) -> DataFrame:
    bounds = payments.agg(F.min("payment_date").alias("first"))
    quarters = bounds.select(F.explode(period_starts(F.col("first"), as_date(as_of), "quarter")).alias("quarter_start"))
    return quarters.select(
        "quarter_start",
        F.date_sub(F.add_months("quarter_start", 3), 1).alias("quarter_end"),
        yearquarter(F.col("quarter_start")).alias("yearquarter"),
    )


def batch_name(night: dt.date) -> str:
    """Name of a night's batch in the store; names compare like dates."""
    return f"{night:%Y%m%d}".rjust(8, "0")
