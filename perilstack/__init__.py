"""perilstack: a Spark-native nightly load and analytics engine for insurance portfolios.

Nightly snapshot files of customers, policies, claims, payments and endorsements are
loaded, kept as an append-only change history, curated into one current valid row per
id, audited for bad data, and rolled up into loss-ratio, trend, risk and exposure marts.
Every step is a DataFrame transformation, so Catalyst plans the whole chain.
"""

__all__ = ["schemas", "session"]
