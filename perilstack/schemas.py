"""Entity specs: one small description drives loading, history, curation and audit for
all five entities instead of five copies of the same job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)  # every total and sum
RATIO = T.DecimalType(20, 8)  # loss ratios, rounded half up to 8 places


@dataclass(frozen=True)
class Entity:
    name: str  # plural entity name, e.g. "claims"
    snapshot_table: str  # nightly snapshot table in the input folder
    key: str  # id of a curated row
    fields: tuple[tuple[str, T.DataType], ...]  # business columns in file order, key first
    dedupe_keys: tuple[str, ...]  # one history version per these values per night
    parent: str | None = None  # parent entity name
    fk: str | None = None  # foreign key to the parent
    positive: str | None = None  # amount that must be > 0 to be curated

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]

    @property
    def types(self) -> dict[str, T.DataType]:
        return dict(self.fields)

    @property
    def history_table(self) -> str:
        return f"col_{self.name}"

    @property
    def curated_table(self) -> str:
        return f"trn_{self.name}"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def record_source(self) -> str:
        return f"raw_{self.name}"

    @property
    def dedupe_order(self) -> list[str]:
        """Columns that pick the surviving copy of a key within one night (descending, nulls last)."""
        return [c for c in self.columns if c not in self.dedupe_keys]

    @property
    def rank_order(self) -> list[str]:
        """Tiebreak columns for equal loaded_at when picking the current version."""
        return [c for c in self.columns if c != self.key]

    def history_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t) for c, t in self.fields]
            + [T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("record_source", T.StringType())]
        )

    def curated_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t) for c, t in self.fields] + [T.StructField("loaded_at", T.TimestampNTZType())]
        )

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.fields])


CUSTOMERS = Entity(
    name="customers",
    snapshot_table="customer_snapshots",
    key="customer_id",
    fields=(
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("state", T.StringType()),
        ("industry", T.StringType()),
    ),
    dedupe_keys=("customer_id",),
)

POLICIES = Entity(
    name="policies",
    snapshot_table="policy_snapshots",
    key="policy_id",
    fields=(
        ("policy_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("policy_type", T.StringType()),
        ("effective_date", T.DateType()),
        ("expiration_date", T.DateType()),
        ("premium", T.DecimalType(8, 2)),
    ),
    dedupe_keys=("policy_id",),
    parent="customers",
    fk="customer_id",
)

CLAIMS = Entity(
    name="claims",
    snapshot_table="claim_snapshots",
    key="claim_id",
    fields=(
        ("claim_id", T.LongType()),
        ("policy_id", T.LongType()),
        ("claim_date", T.DateType()),
        ("claim_amount", T.DecimalType(12, 2)),
        ("claim_status", T.StringType()),
    ),
    # a claim id seen under two policies keeps one version per policy
    dedupe_keys=("claim_id", "policy_id"),
    parent="policies",
    fk="policy_id",
    positive="claim_amount",
)

PAYMENTS = Entity(
    name="payments",
    snapshot_table="payment_snapshots",
    key="payment_id",
    fields=(
        ("payment_id", T.LongType()),
        ("policy_id", T.LongType()),
        ("payment_date", T.DateType()),
        ("payment_amount", T.DecimalType(8, 2)),
    ),
    dedupe_keys=("payment_id",),
    parent="policies",
    fk="policy_id",
    positive="payment_amount",
)

ENDORSEMENTS = Entity(
    name="endorsements",
    snapshot_table="endorsement_docs",
    key="endorsement_id",
    fields=(
        ("endorsement_id", T.LongType()),
        ("policy_id", T.LongType()),
        ("endorsement_type", T.StringType()),
        ("endorsement_date", T.DateType()),
        ("endorsement_amount", T.DecimalType(8, 2)),
    ),
    dedupe_keys=("endorsement_id",),
    parent="policies",
    fk="policy_id",
)

# parents before children: the order every nightly run applies them in
ENTITIES: tuple[Entity, ...] = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS, ENDORSEMENTS)
BY_NAME = {e.name: e for e in ENTITIES}

# The three claim statuses that count towards a loss ratio.
RATIO_STATUSES = ("CLOSED", "OPEN", "PENDING")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("action_taken", T.StringType()),
    ]
)
