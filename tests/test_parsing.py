"""Strict typing of landing lines and endorsement JSON, on small hand-made lines.

All ids, names and amounts below are made up for the tests.
"""

from decimal import Decimal

import datetime as dt

from perilstack.schemas import BY_NAME
from perilstack.sources import landing


def lines_df(spark, file_name, lines):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def parsed(spark, file_name, lines, entity):
    df = landing.parse_lines(lines_df(spark, file_name, lines), BY_NAME[entity])
    return {r["line_no"]: r for r in df.collect()}


def test_customer_csv_rules(spark):
    lines = [
        "customer_id,customer_name,state,industry",
        '1,"Acme, Inc",IL,Retail',
        '2,"Say ""hi"" Co",tx,',
        "3, Padded ,NULL,n/a",
        '4,"NULL",CA,Energy',
        "5,Too,Many,Fields,Here",
        "6,Short,IL",
        "X7,Bad Id,IL,Retail",
        "8,Long State,ILL,Retail",
        "9.5,Frac Id,IL,Retail",
        '10,"unterminated,IL,Retail',
        " 11,Space Id,IL,Retail",
    ]
    p = parsed(spark, "customers_20990101_000.csv", lines, "customers")
    assert 1 not in p  # header
    assert p[2]["customer_name"] == "Acme, Inc" and p[2]["reject_reason"] is None
    assert p[3]["customer_name"] == 'Say "hi" Co' and p[3]["state"] == "tx" and p[3]["industry"] is None
    assert p[4]["customer_name"] == " Padded " and p[4]["state"] is None and p[4]["industry"] == "n/a"
    assert p[5]["customer_name"] == "NULL"  # only an unquoted NULL is null
    for bad in (6, 7, 8, 9, 10, 11, 12):
        assert p[bad]["reject_reason"] is not None, bad


def test_amount_and_date_rules(spark):
    lines = [
        "policy_id,customer_id,policy_type,effective_date,expiration_date,premium",
        "1,2,Auto,2025-01-01,2025-12-31,1200.005",
        "2,2,Auto,2025-01-01,2024-12-31,-0.004",
        "3,2,Auto,2025-01-01,2025-12-31,1000000.00",
        "4,2,Auto,2025-02-30,2025-12-31,10",
        "5,2,Auto,2025,2025-12-31,10",
        "6,2,Auto,31/01/2024,2025-12-31,10",
        "7,2,Auto,2025-01-01,2025-12-31,12.3.4",
        "8,2,Auto,2025-01-01,2025-12-31,1e400",
        "9,2,Auto,2025-01-01,2025-12-31,999999.994",
        "10,2,Auto,2025-01-01,2025-12-31,999999.995",
        "11,2,Auto,,,",
    ]
    p = parsed(spark, "policies_20990101_000.csv", lines, "policies")
    assert p[2]["premium"] == Decimal("1200.01")
    assert p[3]["premium"] == Decimal("0.00") and p[3]["expiration_date"] == dt.date(2024, 12, 31)
    assert p[10]["premium"] == Decimal("999999.99")
    assert p[12]["effective_date"] is None and p[12]["premium"] is None and p[12]["reject_reason"] is None
    for bad in (4, 5, 6, 7, 8, 9, 11):
        assert p[bad]["reject_reason"] is not None, bad


def test_endorsement_json_rules(spark):
    lines = [
        "[",
        '{"endorsement_id": 1, "policy_id": 10, "endorsement_type": "Coverage Increase", "endorsement_date": "2025-02-01", "endorsement_amount": 100},',
        '{"endorsement_id": "2", "policy_id": 10, "endorsement_type": "NULL", "endorsement_date": "", "endorsement_amount": "-20.5", "note": "x", "agent": {"code": "A"}},',
        '{"endorsement_id": 3, "policy_id": 10, "endorsement_type": "Cancellation", "endorsement_date": "03/15/2024", "endorsement_amount": 1},',
        '{"endorsement_id": 4, "policy_id": 10, "endorsement_type": "Cancellation", "endorsement_date": "2024-03-15", "endorsement_amount": "n/a"},',
        '{"endorsement_id": 5, "policy_id": null},',
        '{"endorsement_id": 6, "policy_id": 10, "endorsement_amount": 1000000},',
        "not json,",
        '{"endorsement_id": 8, "policy_id": 10, "endorsement_amount": 0.005}',
        "]",
    ]
    p = parsed(spark, "endorsements_20990101_000.json", lines, "endorsements")
    assert 1 not in p and 10 not in p
    assert p[2]["endorsement_amount"] == Decimal("100.00") and p[2]["reject_reason"] is None
    assert p[3]["endorsement_id"] == 2 and p[3]["endorsement_type"] is None and p[3]["endorsement_date"] is None
    assert p[3]["endorsement_amount"] == Decimal("-20.50")
    assert p[6]["reject_reason"] is None and p[6]["policy_id"] is None and p[6]["endorsement_type"] is None
    assert p[9]["endorsement_amount"] == Decimal("0.01")
    for bad in (4, 5, 7, 8):
        assert p[bad]["reject_reason"] is not None, bad


def test_counts_add_up(spark):
    lines = ["payment_id,policy_id,payment_date,payment_amount", "1,2,2025-01-01,5", "2,2,bad,5", "3,2,2025-01-01,-500.00"]
    df = lines_df(spark, "payments_20990101_000.csv", lines)
    summary = landing.data_line_counts(df).collect()[0]
    assert (summary["data_lines"], summary["loaded_rows"], summary["rejected_lines"]) == (3, 2, 1)
    assert [r["line_no"] for r in landing.rejects(df).collect()] == [3]
    assert landing.load_entity(df, BY_NAME["payments"]).count() == 2
