"""JSON endorsement typing against a plain-Python model of the field rules, on random docs.

All docs are made up for the test.
"""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perilstack.schemas import ENDORSEMENTS
from perilstack.sources.documents import add_typed_doc

NULLS = ("", "NULL")


class Bad(Exception):
    pass


def as_id(v):
    if v is None or (isinstance(v, str) and v in NULLS):
        return None
    if isinstance(v, bool) or isinstance(v, float) or not isinstance(v, (int, str)):
        raise Bad
    text = str(v)
    if not re.fullmatch(r"-?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise Bad
    return int(text)


def as_text(v):
    if v is None or (isinstance(v, str) and v in NULLS):
        return None
    if not isinstance(v, str):
        raise Bad
    return v


def as_date(v):
    v = as_text(v)
    if v is None:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        raise Bad
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        raise Bad from None


def as_amount(v):
    if v is None or (isinstance(v, str) and v in NULLS):
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        raise Bad
    text = repr(v) if isinstance(v, float) else str(v)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]*)?", text):
        raise Bad
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(value) >= Decimal("1000000"):
        raise Bad
    return value


def model(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    try:
        return (
            as_id(obj.get("endorsement_id")),
            as_id(obj.get("policy_id")),
            as_text(obj.get("endorsement_type")),
            as_date(obj.get("endorsement_date")),
            as_amount(obj.get("endorsement_amount")),
        )
    except Bad:
        return None


VALUES = st.sampled_from(
    [None, "", "NULL", "12", " 12", "-3", "1e2", "n/a", "2025-01-05", "2025-02-30", "03/15/2024", "Coverage Increase",
     7, -2, 2**63, 12.345, -0.005, 1.5, 1e2, 999999.995, True, [1], {"k": 1}]
)
KEYS = ["endorsement_id", "policy_id", "endorsement_type", "endorsement_date", "endorsement_amount", "note"]
DOCS = st.one_of(
    st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=6).map(json.dumps),
    st.sampled_from(["not json", "[1, 2]", "7", '{"endorsement_id": 1,'])
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(DOCS, min_size=50, max_size=150))
def test_json_typing_matches_model(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, doc string")
    typed = add_typed_doc(df, "doc", reason="_bad").collect()
    got = {r["i"]: (None if r["_bad"] is not None else tuple(r[c] for c in ENDORSEMENTS.columns)) for r in typed}
    for i, d in enumerate(docs):
        assert got[i] == model(d), d
