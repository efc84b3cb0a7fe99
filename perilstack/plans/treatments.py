"""How far loss ratios depend on the way bad data is treated.

Each treatment changes one rule of curation and leaves the rest as it is. Only the tables
that the rule touches are curated again, from stored history; the others are the stored
ones. Nothing is written.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.curate import Curated, backfill_curated
from ..schemas import BY_NAME, CLAIMS, ENDORSEMENTS, PAYMENTS, POLICIES, RATIO
from .backfill import SnapshotState
from .marts import loss_ratio_by_policy_type

AS_BUILT = "as built"
DUMMY_TYPE = "dummy"
# Endorsement types that say which sign an amount should have; others keep theirs.
RAISES = ("Coverage Increase",)
LOWERS = ("Coverage Decrease", "Cancellation")
FACTS = (CLAIMS, PAYMENTS, ENDORSEMENTS)


def signs_by_type(endorsements: DataFrame) -> DataFrame:
    """Endorsements whose amount has the sign that their type calls for."""
    kind, amount = F.col("endorsement_type"), F.col("endorsement_amount")
    signed = F.when(kind.isin(*RAISES), F.abs(amount)).when(kind.isin(*LOWERS), -F.abs(amount)).otherwise(amount)
    return endorsements.withColumn("endorsement_amount", signed)


def endorsement_signs(state: SnapshotState) -> dict[str, DataFrame]:
    return {ENDORSEMENTS.name: signs_by_type(state.curated.endorsements)}


def payment_signs(state: SnapshotState) -> dict[str, DataFrame]:
    """Negative payments were entered with the wrong sign, so they count as paid."""
    history = state.histories[PAYMENTS.name].withColumn("payment_amount", F.abs("payment_amount"))
    return {PAYMENTS.name: backfill_curated(history, PAYMENTS, state.curated_since(POLICIES.name), state.run_nights)[0]}


def dummy_policies(state: SnapshotState) -> dict[str, DataFrame]:
    """Facts of unknown policies count, under a stand-in policy for each unknown id."""
    tables = {}
    for e in FACTS:
        known = state.histories[e.name].where(F.col(e.fk).isNotNull())
        tables[e.name] = backfill_curated(known, replace(e, parent=None), None, state.run_nights)[0]
    policies = state.curated.policies
    ids = reduce(DataFrame.unionByName, [tables[e.name].select(POLICIES.key) for e in FACTS]).distinct()
    stand_ins = ids.join(policies.select(POLICIES.key), POLICIES.key, "left_anti").withColumn("policy_type", F.lit(DUMMY_TYPE))
    return tables | {POLICIES.name: policies.unionByName(stand_ins, allowMissingColumns=True)}


def no_inverted_terms(state: SnapshotState) -> dict[str, DataFrame]:
    """A policy version that ends before it starts is not valid; an older one may stand in."""
    inverted = F.coalesce(F.col("expiration_date") < F.col("effective_date"), F.lit(False))
    history = state.histories[POLICIES.name].where(~inverted)
    policies, since = backfill_curated(history, POLICIES, state.curated_since(POLICIES.parent), state.run_nights)
    facts = {e.name: backfill_curated(state.histories[e.name], e, since, state.run_nights)[0] for e in FACTS}
    return facts | {POLICIES.name: policies}


# The tables that each treatment changes, as a function of the state.
TREATMENTS = {
    AS_BUILT: lambda state: {},
    "endorsement signs": endorsement_signs,
    "payment signs": payment_signs,
    "dummy policies": dummy_policies,
    "no inverted terms": no_inverted_terms,
}


def loss_ratio_by_treatment(state: SnapshotState) -> DataFrame:
    """Loss ratio per treatment and policy type, and how far it is from the one as built.

    The change is null where either ratio is, as for a type that only one treatment has.
    """
    ratios = []
    for name, change in TREATMENTS.items():
        tables = {e: state.curated[e] for e in BY_NAME} | change(state)
        mart = loss_ratio_by_policy_type(Curated(tables)) if name != AS_BUILT else state.mart("loss_ratio_by_policy_type")
        ratios.append(mart.select(F.lit(name).alias("treatment"), "policy_type", "type_payments_endorsements", "type_claims", "loss_ratio"))
    built = F.max(F.when(F.col("treatment") == AS_BUILT, F.col("loss_ratio"))).over(Window.partitionBy("policy_type"))
    return reduce(DataFrame.unionByName, ratios).withColumn("ratio_change", (F.col("loss_ratio") - built).cast(RATIO))
