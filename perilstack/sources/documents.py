"""Typing of endorsement JSON objects.

Each object is parsed once into a variant; the five fields are read by exact key and
typed by the strict field rules. Ids may be JSON integers or digit strings, amounts JSON
numbers or numeric strings, type and date must be JSON strings. A missing key, JSON null,
``""`` and ``"NULL"`` are null. Any other value that cannot be typed marks the whole
object as failed, and readers skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ENDORSEMENTS
from .fields import add_typed

# JSON scalars that stand for "no value".
NULL_TOKENS = ("", "NULL")


def _text(v: Column, name: str) -> Column:
    text = F.call_function("try_variant_get", v, F.lit(f"$.{name}"), F.lit("string"))
    return F.when(~text.isin(*NULL_TOKENS), text)


def _kind(v: Column, name: str) -> Column:
    return F.call_function("schema_of_variant", F.call_function("variant_get", v, F.lit(f"$.{name}")))


def parse_doc(doc: Column) -> Column:
    """The parsed variant of a JSON text (null when it is not valid JSON)."""
    return F.call_function("try_parse_json", doc)


# Fields that must be JSON strings (ids and amounts may also be numbers).
STRING_ONLY = ("endorsement_type", "endorsement_date")
# Ids and amounts read as the text of the JSON value.
AS_WRITTEN = "endorsement_id string, policy_id string, endorsement_amount string"


def add_typed_doc(df: DataFrame, doc: str, prefix: str = "", reason: str = "_reason", when: Column | None = None) -> DataFrame:
    """Add the typed endorsement columns of JSON object text ``doc`` and the first failure.

    The text is parsed once into a variant column; fields are read by exact key.
    ``when`` limits parsing to the rows it holds for (other rows get nulls).
    """
    # a repeated key is no fault of an object; the last value counts
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v, j = f"_v_{prefix}", f"_j_{prefix}"
    text = F.col(doc) if when is None else F.when(when, F.col(doc))
    # ids and amounts as written (a fractional number is no id); the variant gives JSON kinds
    written = F.from_json(text, AS_WRITTEN)
    staged = df.select("*", parse_doc(text).alias(v), written.alias(j))
    kinds = {n: f"_k_{prefix}{n}" for n in STRING_ONLY}
    staged = staged.select("*", *[_kind(F.col(v), n).alias(k) for n, k in kinds.items()])

    def raw(n: str) -> Column:
        t = F.col(f"{j}.{n}")
        return F.when(~t.isin(*NULL_TOKENS), t)

    texts = {
        n: (F.when(F.col(kinds[n]) == "STRING", _text(F.col(v), n)) if n in kinds else raw(n))
        for n, _ in ENDORSEMENTS.fields
    }
    typed = add_typed(staged, texts, ENDORSEMENTS.fields, prefix=prefix, reason=f"_r_{prefix}")
    wrong_kind = None
    for n, k in kinds.items():
        bad = F.col(k).isNotNull() & ~F.col(k).isin("STRING", "VOID")
        wrong_kind = bad if wrong_kind is None else wrong_kind | bad
    first = (
        F.when(F.col(v).isNull(), F.lit("bad JSON"))
        .when(~F.ltrim(F.col(doc)).startswith("{"), F.lit("not a JSON object"))
        .when(wrong_kind, F.lit("field of the wrong JSON type"))
        .otherwise(F.col(f"_r_{prefix}"))
    )
    if when is not None:
        first = F.when(when, first)
    return typed.select("*", first.alias(reason)).drop(v, j, f"_r_{prefix}", *kinds.values())
