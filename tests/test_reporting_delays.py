"""Reporting lags and orphaned keys on hand-worked rows, made up for the test."""

from perilstack.plans import quality


def test_claim_lags_by_policy_type(spark):
    claims = spark.sql("""select * from values (1L, 10L, date'2025-01-01'), (2L, 10L, date'2025-01-04'), (3L, 10L, date'2024-12-31'),
        (4L, 11L, date'2025-01-01'), (5L, 10L, null) t(claim_id, policy_id, claim_date)""")
    policies = spark.sql("select * from values (10L, 'Auto'), (11L, null) t(policy_id, policy_type)")
    seen = spark.sql("""select id as claim_id, cast(at as timestamp_ntz) as snapshot_at from values (1L, '2025-01-02 01:00:00'),
        (1L, '2025-01-03 01:00:00'), (2L, '2025-01-03 01:00:00'), (3L, '2025-01-03 01:00:00'), (3L, '2025-01-03 01:00:00'),
        (4L, '2025-01-03 01:00:00') t(id, at)""")
    rows = {tuple(r) for r in quality.claim_lag_by_type(claims, policies, seen).collect()}
    assert rows == {("Auto", True, 1, 1, 1, 1), ("Auto", False, 2, -1, 3, 3), (None, False, 1, 2, 2, 2)}


def test_orphaned_keys(spark):
    def table(columns, values):
        return spark.sql(f"select * from values {values} t({columns})")

    histories = {
        "customers": table("customer_id, loaded_at", "(1L, 1), (2L, 1)"),
        "policies": table("policy_id, customer_id, loaded_at", "(10L, 1L, 1), (11L, 2L, 2), (11L, 2L, 3), (12L, 9L, 3), (13L, null, 1)"),
        "claims": table("claim_id, policy_id, loaded_at", "(1L, 10L, 1), (2L, 11L, 2), (null, 99L, 1)"),
        "payments": table("payment_id, policy_id, loaded_at", "(1L, 11L, 1), (2L, 11L, 4)"),
        "endorsements": table("endorsement_id, policy_id, loaded_at", "(1L, 99L, 5)"),
    }
    curated = {"customers": table("customer_id", "(1L)"), "policies": table("policy_id", "(10L)")}
    rows = {tuple(r) for r in quality.orphaned_data(histories, curated).collect()}
    assert rows == {
        ("trn_customers", 2, 1, 0, 0, 0, 2, True), ("trn_customers", 9, 1, 0, 0, 0, 3, False),
        ("trn_policies", 11, 0, 1, 2, 0, 1, True), ("trn_policies", 99, 0, 0, 0, 1, 1, False),
    }
