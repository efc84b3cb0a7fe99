"""Strict typing of text fields, shared by the CSV and JSON readers.

Every rule is a built-in column expression, so typing runs inside whole-stage codegen.
Each typer returns ``(value, failed)``: ``value`` is the typed value or null, ``failed``
is true when non-null text could not be typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole numbers: optional minus, digits only (no spaces, signs or exponents).
ID_PATTERN = r"^-?[0-9]+\z"
# Plain decimals: optional minus, digits, optional point and fraction digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"
# Calendar dates written as YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def typed_id(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(ID_PATTERN), text.try_cast(T.LongType()))
    return value, text.isNotNull() & value.isNull()


def typed_date(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(DATE_PATTERN), text.try_cast(T.DateType()))
    return value, text.isNotNull() & value.isNull()


def typed_amount(text: Column, dtype: T.DecimalType) -> tuple[Column, Column]:
    """Round half up to 2 places, then require the value to fit ``dtype``.

    Half-up rounding at 2 places depends only on the third fraction digit, so the text is
    cut to 3 fraction digits before the exact decimal cast.
    """
    cut = F.regexp_extract(text, r"^(-?[0-9]+(\.[0-9]{0,3})?)", 1)
    wide = cut.try_cast(T.DecimalType(20, 3))
    value = F.when(text.rlike(AMOUNT_PATTERN), F.round(wide, 2).try_cast(dtype))
    return value, text.isNotNull() & value.isNull()


def typed_text(text: Column, max_len: int | None = None) -> tuple[Column, Column]:
    if max_len is None:
        return text, F.lit(False)
    ok = F.length(text) <= max_len
    return F.when(ok, text), text.isNotNull() & ~ok


def typed_field(text: Column, dtype: T.DataType, max_len: int | None = None) -> tuple[Column, Column]:
    if isinstance(dtype, T.LongType):
        return typed_id(text)
    if isinstance(dtype, T.DateType):
        return typed_date(text)
    if isinstance(dtype, T.DecimalType):
        return typed_amount(text, dtype)
    return typed_text(text, max_len)


# Longest allowed text per column; a state is a two-letter code.
MAX_LENGTH = {"state": 2}


def add_typed(df: DataFrame, texts: dict[str, Column], fields, prefix: str = "", reason: str = "_reason") -> DataFrame:
    """Add typed columns ``prefix + name`` and the first failure ``reason`` (null if none).

    Typing is staged over three projections - field texts, typed values, then failure
    flags that only compare the two - so each regex and cast runs once per field and
    the generated code stays small.
    """
    tcol = {name: f"_t_{prefix}{name}" for name, _ in fields}
    staged = df.select("*", *[texts[name].alias(tcol[name]) for name, _ in fields])
    typed = []
    for name, dtype in fields:
        value, _ = typed_field(F.col(tcol[name]), dtype, MAX_LENGTH.get(name))
        typed.append(value.cast(dtype).alias(prefix + name))
    staged = staged.select("*", *typed)
    first = F.lit(None).cast(T.StringType())
    for name, _ in reversed(list(fields)):
        failed = F.col(tcol[name]).isNotNull() & F.col(prefix + name).isNull()
        first = F.when(failed, F.lit(f"bad {name}")).otherwise(first)
    return staged.select("*", first.alias(reason)).drop(*tcol.values())


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``cols``.

    A plain filter on a typing result would be pushed below the typing projections and
    re-run every regex and parse inside the predicate; exploding a zero-or-one element
    array keeps the typing computed once per row.
    """
    packed = F.when(cond, F.array(F.struct(*cols))).otherwise(F.array())
    return df.select(F.explode(packed).alias("_row")).select("_row.*")
