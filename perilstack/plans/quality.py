"""Data-quality and lineage reports over history, snapshots and curated tables.

Per-id windows here are bounded by the number of nights (history holds at most one
version per id and night), and counts use grouped aggregates with partial combines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import audit as au
from ..operators.history import growing
from ..schemas import BY_NAME, CLAIMS, CUSTOMERS, ENDORSEMENTS, ENTITIES, MONEY, PAYMENTS, POLICIES, Entity


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def customer_version_timeline(history: DataFrame) -> DataFrame:
    h = history.where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("loaded_at")
    return h.select(
        *CUSTOMERS.columns,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def _changes_by_night(history: DataFrame, snapshot: DataFrame, entity: Entity) -> DataFrame:
    """One entity's new, changed and vanished ids per night, zeros included.

    History and snapshot meet in one row per id, which holds the nights of each.
    """
    key = F.col(entity.key).alias("id")
    stored = history.select(key, F.to_date("loaded_at").alias("night"), F.lit(True).alias("in_history"))
    seen = snapshot.select(key, F.to_date("snapshot_at").alias("night"), F.lit(False).alias("in_history"))
    nights = snapshot.select(F.to_date("snapshot_at").alias("night")).distinct()
    nights_of = lambda rows: F.sort_array(F.collect_set(F.when(rows, F.col("night"))))
    ids = stored.union(seen).where(F.col("id").isNotNull()).groupBy("id").agg(
        nights_of(F.col("in_history")).alias("stored"), nights_of(~F.col("in_history")).alias("present")
    ).withColumn("nights", nights.agg(F.sort_array(F.collect_set("night"))).scalar())
    following = F.transform("present", lambda night: F.get("nights", F.array_position("nights", night).cast("int")))
    changes = {
        "new_ids": F.slice("stored", 1, 1),
        "changed_ids": F.slice("stored", 2, F.size("stored")),
        "vanished_ids": F.array_compact(F.array_except(following, "present")),
    }
    named_as = lambda name: lambda night: F.struct(night.alias("night"), F.lit(name).alias("change"))
    named = [F.transform(on, named_as(name)) for name, on in changes.items()]
    marked = ids.select(F.inline(F.concat(*named)))
    counts = [F.count_if(F.col("change") == name).alias(name) for name in changes]
    return marked.union(nights.select("night", F.lit(None))).groupBy(F.lit(entity.history_table).alias("table_name"), "night").agg(*counts)


def daily_change_summary(histories: dict[str, DataFrame], snapshots: dict[str, DataFrame]) -> DataFrame:
    """Per history table and night: ids that arrived, changed or vanished."""
    return _union([_changes_by_night(histories[e.name], snapshots[e.name], e) for e in ENTITIES])


def finding_first_seen(histories: dict[str, DataFrame], curated) -> DataFrame:
    """Earliest loaded_at of a version showing each logged finding (non-null ids only)."""
    parts = []
    pol, pay = histories[POLICIES.name], histories[PAYMENTS.name]

    def tag(df, e, reason, action):
        return df.select(
            F.lit(e.curated_table).alias("table_name"),
            F.col(e.key).alias("table_id"),
            reason.cast("string").alias("reason"),
            F.lit(action).alias("action_taken"),
            "loaded_at",
        )

    parts.append(tag(pol.where(F.col("expiration_date") < F.col("effective_date")), POLICIES, F.lit(au.INVERTED_DATES), au.INVERTED_ACTION))
    parts.append(tag(pay.where(F.col("payment_amount") <= 0), PAYMENTS, F.lit(au.NON_POSITIVE), au.NON_POSITIVE_ACTION))
    for e in (POLICIES, CLAIMS, PAYMENTS):
        parent = BY_NAME[e.parent]
        orph = au.orphans(histories[e.name], e, curated[parent.name].select(parent.key))
        parts.append(tag(orph, e, au.missing_parent_reason(parent, F.col(e.fk)), au.ORPHAN_ACTION))
    orph = au.orphans(histories[ENDORSEMENTS.name], ENDORSEMENTS, pol.select(POLICIES.key))
    parts.append(tag(orph, ENDORSEMENTS, F.lit(None), au.ORPHAN_ACTION))
    found = _union(parts).where(F.col("table_id").isNotNull())
    return found.groupBy("table_name", "table_id", "reason", "action_taken").agg(F.min("loaded_at").alias("first_seen")).select(
        "table_name", "table_id", "reason", "first_seen"
    )


def claim_status_transitions(history: DataFrame) -> DataFrame:
    h = history.where(F.col("claim_id").isNotNull() & F.col("policy_id").isNotNull())
    w = Window.partitionBy("claim_id", "policy_id").orderBy("loaded_at")
    pairs = h.select(
        F.lag("claim_status").over(w).alias("from_status"),
        F.col("claim_status").alias("to_status"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    moved = pairs.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def snapshot_duplicate_keys(snapshots: dict[str, DataFrame]) -> DataFrame:
    out = []
    for e in ENTITIES:
        s = snapshots[e.name].where(F.col(e.key).isNotNull())
        g = s.groupBy("snapshot_at", e.key).agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(F.struct(*e.columns)).alias("versions"),
        )
        out.append(
            g.where(F.col("copies") >= 2).select(
                F.lit(e.snapshot_table).alias("table_name"),
                "snapshot_at",
                F.col(e.key).alias("id"),
                F.col("copies").cast("bigint"),
                F.col("versions").cast("bigint"),
            )
        )
    return _union(out)


def vanished_records(curated, snapshots: dict[str, DataFrame], last_night) -> DataFrame:
    out = []
    for e in ENTITIES:
        last_ids = snapshots[e.name].where(F.to_date("snapshot_at") == last_night).select(e.key).where(F.col(e.key).isNotNull())
        cur = curated[e.name].where(F.col(e.key).isNotNull())
        gone = cur.join(last_ids, e.key, "left_anti")
        out.append(gone.select(F.lit(e.curated_table).alias("table_name"), F.col(e.key).alias("id"), F.col("loaded_at").alias("last_loaded_at")))
    return _union(out)


def late_parent_admissions(curated, snapshots: dict[str, DataFrame]) -> DataFrame:
    first = {
        e.name: snapshots[e.name]
        .where(F.col(e.key).isNotNull())
        .groupBy(e.key)
        .agg(F.min(F.to_date("snapshot_at")).alias("first_seen"))
        for e in ENTITIES
    }
    out = []
    for e in ENTITIES:
        if not e.parent:
            continue
        parent = BY_NAME[e.parent]
        rows = curated[e.name].where(F.col(e.key).isNotNull() & F.col(e.fk).isNotNull()).select(e.key, e.fk)
        rows = rows.join(first[e.name], e.key)
        pf = first[parent.name].select(F.col(parent.key).alias(e.fk), F.col("first_seen").alias("parent_first_seen"))
        rows = rows.join(pf, e.fk).where(F.col("parent_first_seen") > F.col("first_seen"))
        out.append(
            rows.select(
                F.lit(e.curated_table).alias("table_name"),
                F.col(e.key).alias("id"),
                F.col(e.fk).alias("parent_id"),
                "first_seen",
                "parent_first_seen",
            )
        )
    return _union(out)


def _claims_with_terms(curated) -> DataFrame:
    """Curated claims with their policy's columns, and whether they fall outside its term."""
    pols = curated["policies"].where(F.col("policy_id").isNotNull()).drop("loaded_at", "premium")
    dated = F.col("claim_date").isNotNull() & F.col("effective_date").isNotNull() & F.col("expiration_date").isNotNull()
    out = dated & ((F.col("claim_date") < F.col("effective_date")) | (F.col("claim_date") > F.col("expiration_date")))
    return curated["claims"].join(pols, "policy_id").withColumn("out_of_term", out)


def out_of_term_claims(curated) -> DataFrame:
    out = F.col("out_of_term")
    return _claims_with_terms(curated).groupBy("policy_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count(F.when(out, 1)).cast("bigint").alias("out_of_term"),
        F.coalesce(F.sum(F.when(out, F.col("claim_amount"))), F.lit(0)).cast(MONEY).alias("out_of_term_amount"),
    )


def claims_covered_elsewhere(curated) -> DataFrame:
    """Claims outside their policy's term, with the customer's other policies of that type in force that day.

    Days are compared once per policy and date, so a policy with many claims on a day costs no more.
    """
    claims = _claims_with_terms(curated).where("out_of_term")
    days = claims.select("policy_id", "claim_date", "customer_id", "policy_type").distinct()
    others = curated["policies"].where(F.col("policy_id").isNotNull()).select(
        F.col("policy_id").alias("other_id"), "customer_id", "policy_type", F.col("effective_date").alias("since"), F.col("expiration_date").alias("until")
    )
    covering = days.join(others, ["customer_id", "policy_type"]).where("other_id <> policy_id and claim_date between since and until")
    found = covering.groupBy("policy_id", "claim_date").agg(F.count("*").alias("n"), F.min("other_id").alias("one"))
    return claims.join(found, ["policy_id", "claim_date"], "left").select(
        "claim_id", "policy_id", "claim_date", "claim_amount", F.coalesce("n", F.lit(0)).alias("covering_policies"),
        F.when(F.col("n") == 1, F.col("one")).alias("covering_policy_id"),
    )


def policies_without_payments(curated) -> DataFrame:
    paid = curated["payments"].select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return curated["policies"].join(paid, "policy_id", "left_anti").select("policy_id", "customer_id", "policy_type", "premium")


# Types whose amounts should be positive, and those whose amounts should be negative.
INCREASING_TYPES = ("Coverage Increase",)
DECREASING_TYPES = ("Coverage Decrease", "Cancellation")


def endorsement_sign_anomalies(curated) -> DataFrame:
    t, a = F.col("endorsement_type"), F.col("endorsement_amount")
    bad = (t.isin(*INCREASING_TYPES) & (a < 0)) | (t.isin(*DECREASING_TYPES) & (a > 0))
    return curated["endorsements"].where(bad).select("endorsement_id", "policy_id", "endorsement_type", "endorsement_amount")


def curated_integrity(curated) -> DataFrame:
    out = []
    for e in ENTITIES:
        df = curated[e.name]
        counts = df.groupBy(e.key).agg(F.count(F.lit(1)).alias("n"))
        dup = counts.where(F.col(e.key).isNotNull() & (F.col("n") > 1)).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
        nul = df.where(F.col(e.key).isNull()).agg(F.count(F.lit(1)).alias("violations"))
        out.append(dup.select(F.lit(e.curated_table).alias("table_name"), F.lit("duplicate id").alias("check_name"), "violations"))
        out.append(nul.select(F.lit(e.curated_table).alias("table_name"), F.lit("null id").alias("check_name"), "violations"))
        if e.parent:
            parent = BY_NAME[e.parent]
            pids = curated[parent.name].select(F.col(parent.key).alias(e.fk)).where(F.col(e.fk).isNotNull())
            miss = df.join(growing(pids), e.fk, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
            out.append(miss.select(F.lit(e.curated_table).alias("table_name"), F.lit("missing parent").alias("check_name"), "violations"))
    res = _union(out)
    return res.select("table_name", "check_name", F.col("violations").cast("bigint").alias("violations"))


def assert_integrity(checks: DataFrame) -> None:
    """Fail when a curated table has duplicate ids or rows without a curated parent.

    The check table has one row per table and check (13 rows), so collecting it is bounded.
    """
    bad = [r for r in checks.collect() if r["check_name"] != "null id" and r["violations"]]
    if bad:
        raise ValueError(f"curated integrity violated: {bad}")


def mart_reconciliation(m1: DataFrame, m4: DataFrame) -> DataFrame:
    m4t = m4.groupBy("policy_type").agg(
        F.sum("payments_endorsements").cast(MONEY).alias("m4_pe"), F.sum("claims").cast(MONEY).alias("m4_claims")
    )
    r = m4t.select(F.col("policy_type").alias("_t"), "m4_pe", "m4_claims")
    j = m1.join(r, m1["policy_type"].eqNullSafe(r["_t"]), "left")
    out = j.select(
        "policy_type",
        F.col("type_payments_endorsements").alias("m1_pe"),
        F.coalesce("m4_pe", F.lit(0)).cast(MONEY).alias("m4_pe"),
        F.col("type_claims").alias("m1_claims"),
        F.coalesce("m4_claims", F.lit(0)).cast(MONEY).alias("m4_claims"),
    )
    return out.withColumn("matches", (F.col("m1_pe") == F.col("m4_pe")) & (F.col("m1_claims") == F.col("m4_claims")))


def audit_summary(log: DataFrame) -> DataFrame:
    kind = F.regexp_replace(F.col("reason"), r" -?[0-9]+$", "")
    return log.groupBy("table_name", kind.alias("reason_kind"), "action_taken").agg(
        F.count(F.lit(1)).cast("bigint").alias("findings"),
        F.countDistinct("table_id").cast("bigint").alias("ids"),
    )


def claim_lag_by_type(claims: DataFrame, policies: DataFrame, claim_snapshots: DataFrame) -> DataFrame:
    """Days from a claim's date to the first night it appears, per policy type.

    Claims of the feed's first night may have been reported long before, so they stand apart.
    """
    seen = claim_snapshots.groupBy("claim_id").agg(F.min("snapshot_at").alias("seen_at"))
    start = claim_snapshots.agg(F.to_date(F.min("snapshot_at"))).first()[0]
    dated = claims.where("claim_id is not null and claim_date is not null").select("claim_id", "policy_id", "claim_date")
    lags = (
        dated.join(seen, "claim_id").join(policies.select("policy_id", "policy_type"), "policy_id", "left")
        .select("policy_type", (F.to_date("seen_at") == F.lit(start)).alias("on_first_night"),
                F.datediff("seen_at", "claim_date").alias("lag"))
    )
    least = lambda share: F.expr(f"cast(percentile_disc({share}) within group (order by lag) as int)")
    return lags.groupBy("policy_type", "on_first_night").agg(
        F.count("*").alias("claims"), least(0.5).alias("median_lag_days"), least(0.9).alias("p90_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def orphaned_data(histories: dict[str, DataFrame], curated: dict[str, DataFrame]) -> DataFrame:
    """Each customer or policy that stored versions refer to but that isn't curated, and what waits for it."""
    kinds = {"policies": "policy_id", "claims": "claim_id", "payments": "payment_id", "endorsements": "endorsement_id"}
    tables = {"policies": ("customers", "customer_id")}
    found = None
    for kind, key in kinds.items():
        parent, parent_key = tables.get(kind, ("policies", "policy_id"))
        waiting = (
            histories[kind].where(F.col(parent_key).isNotNull())
            .groupBy(F.col(parent_key).alias("parent_id"), F.col(key).alias("id")).agg(F.min("loaded_at").alias("first_seen"))
            .groupBy("parent_id").agg(F.count("id").alias("n"), F.min("first_seen").alias("first_seen"))
            .join(curated[parent].select(F.col(parent_key).alias("parent_id")), "parent_id", "left_anti")
            .select(F.lit(f"trn_{parent}").alias("parent_table"), "parent_id", "first_seen",
                    *(F.when(F.lit(k == kind), F.col("n")).otherwise(0).cast("bigint").alias(k) for k in kinds))
        )
        found = waiting if found is None else found.unionByName(waiting)
    delivered = [
        histories[parent].where(F.col(key).isNotNull()).select(F.lit(f"trn_{parent}").alias("parent_table"), F.col(key).alias("parent_id")).distinct()
        for parent, key in (("customers", "customer_id"), ("policies", "policy_id"))
    ]
    delivered = delivered[0].union(delivered[1]).withColumn("delivered", F.lit(True))
    summed = found.groupBy("parent_table", "parent_id").agg(
        *(F.sum(k).alias(k) for k in kinds), F.min("first_seen").alias("first_seen")
    )
    return summed.join(delivered, ["parent_table", "parent_id"], "left").select(
        "parent_table", "parent_id", *kinds, "first_seen", F.coalesce("delivered", F.lit(False)).alias("parent_delivered")
    )
