"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant is a complete query over the snapshot tables registered as views under
their own names. The SQL uses windows and per-night joins - the textbook formulation -
where the Spark jobs use partially combined aggregates; tests compare the two.
Endorsement docs are typed with DuckDB's JSON functions by the same field rules. Loss
ratios use exact integer arithmetic on cents with half-up rounding to 8 places.
"""

from __future__ import annotations

from ..schemas import CLAIMS, CUSTOMERS, ENDORSEMENTS, PAYMENTS, POLICIES, Entity

NIGHTS = """nights AS (
    SELECT DISTINCT CAST(snapshot_at AS DATE) AS night FROM (
        SELECT snapshot_at FROM customer_snapshots UNION ALL SELECT snapshot_at FROM policy_snapshots
        UNION ALL SELECT snapshot_at FROM claim_snapshots UNION ALL SELECT snapshot_at FROM payment_snapshots
        UNION ALL SELECT snapshot_at FROM endorsement_docs))"""


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _history_cte(e: Entity) -> str:
    source = "endorsements_typed" if e is ENDORSEMENTS else e.snapshot_table
    cols = ", ".join(e.columns)
    proj = ", ".join("upper(trim(claim_status, ' ')) AS claim_status" if c == "claim_status" else c for c in e.columns)
    filled = " AND ".join(f"{c} IS NOT NULL" for c in e.columns)
    keys = ", ".join(e.dedupe_keys)
    return f"""hist_{e.name} AS (
    WITH src AS (SELECT {proj}, snapshot_at FROM {source}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY {keys}, snapshot_at ORDER BY {_desc(e.dedupe_order)}) AS rn FROM src),
    surv AS (SELECT {cols}, snapshot_at FROM ranked WHERE rn = 1)
    SELECT {cols}, min(snapshot_at) AS loaded_at, '{e.record_source}' AS record_source FROM surv WHERE {filled} GROUP BY {cols}
    UNION ALL
    SELECT {cols}, snapshot_at AS loaded_at, '{e.record_source}' AS record_source FROM surv WHERE NOT ({filled}))"""


def _curated_ctes(e: Entity) -> str:
    cols = ", ".join(e.columns)
    where = f"WHERE h.{e.positive} > 0" if e.positive else ""
    if e.parent:
        cand = f"""cand_{e.name} AS (
    SELECT h.*, greatest(CAST(h.loaded_at AS DATE), a.from_night) AS start
    FROM hist_{e.name} h JOIN avail_{e.parent} a ON h.{e.fk} = a.id {where})"""
    else:
        cand = f"""cand_{e.name} AS (SELECT h.*, CAST(h.loaded_at AS DATE) AS start FROM hist_{e.name} h {where})"""
    order = f"loaded_at DESC, {_desc(e.rank_order)}"
    return f"""{cand},
avail_{e.name} AS (SELECT {e.key} AS id, min(start) AS from_night FROM cand_{e.name} WHERE {e.key} IS NOT NULL GROUP BY {e.key}),
cur_{e.name} AS (
    SELECT {cols}, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY {e.key} ORDER BY {order}) AS rn FROM cand_{e.name} WHERE {e.key} IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT {cols}, loaded_at FROM (
        SELECT c.*, row_number() OVER (PARTITION BY n.night ORDER BY {order}) AS rn
        FROM cand_{e.name} c JOIN nights n ON c.start <= n.night WHERE c.{e.key} IS NULL)
    WHERE rn = 1)"""


# Endorsement docs typed by the JSON field rules; untypable docs are dropped.
ENDORSEMENTS_TYPED = r"""edocs AS (
    SELECT doc, snapshot_at FROM endorsement_docs
    WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END),
etext AS (
    SELECT snapshot_at,
        nullif(nullif(json_extract_string(doc, '$.endorsement_id'), ''), 'NULL') AS t_id,
        nullif(nullif(json_extract_string(doc, '$.policy_id'), ''), 'NULL') AS t_pol,
        nullif(nullif(json_extract_string(doc, '$.endorsement_type'), ''), 'NULL') AS t_type,
        json_type(doc, '$.endorsement_type') AS k_type,
        nullif(nullif(json_extract_string(doc, '$.endorsement_date'), ''), 'NULL') AS t_date,
        json_type(doc, '$.endorsement_date') AS k_date,
        nullif(nullif(json_extract_string(doc, '$.endorsement_amount'), ''), 'NULL') AS t_amt
    FROM edocs),
etyped AS (
    SELECT snapshot_at, t_id, t_pol, t_type, t_date, t_amt,
        CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS endorsement_id,
        CASE WHEN regexp_full_match(t_pol, '-?[0-9]+') THEN TRY_CAST(t_pol AS BIGINT) END AS policy_id,
        CASE WHEN k_type = 'VARCHAR' THEN t_type END AS endorsement_type,
        CASE WHEN k_date = 'VARCHAR' AND regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS endorsement_date,
        CASE WHEN regexp_full_match(t_amt, '-?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(round(TRY_CAST(regexp_extract(t_amt, '^(-?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(20,3)), 2) AS DECIMAL(8,2))
        END AS endorsement_amount
    FROM etext),
endorsements_typed AS (
    SELECT endorsement_id, policy_id, endorsement_type, endorsement_date, endorsement_amount, snapshot_at FROM etyped
    WHERE NOT ((t_id IS NOT NULL AND endorsement_id IS NULL) OR (t_pol IS NOT NULL AND policy_id IS NULL)
        OR (t_type IS NOT NULL AND endorsement_type IS NULL) OR (t_date IS NOT NULL AND endorsement_date IS NULL)
        OR (t_amt IS NOT NULL AND endorsement_amount IS NULL)))"""


def _chain(*entities: Entity) -> str:
    """CTEs for the history and curated tables of ``entities`` (parents first)."""
    parts = [NIGHTS]
    if ENDORSEMENTS in entities:
        parts.append(ENDORSEMENTS_TYPED)
    for e in entities:
        parts.append(_history_cte(e))
        parts.append(_curated_ctes(e))
    return "WITH " + ",\n".join(parts)


CHAIN_CP = (CUSTOMERS, POLICIES)
CHAIN_ALL = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS)

# ------------------------------------------------------------------ history and curation

COLLECT_CUSTOMERS = f"WITH {_history_cte(CUSTOMERS)} SELECT * FROM hist_customers"
COLLECT_POLICIES = f"WITH {_history_cte(POLICIES)} SELECT * FROM hist_policies"
COLLECT_CLAIMS = f"WITH {_history_cte(CLAIMS)} SELECT * FROM hist_claims"
COLLECT_PAYMENTS = f"WITH {_history_cte(PAYMENTS)} SELECT * FROM hist_payments"

TRANSFORM_CUSTOMERS = f"{_chain(CUSTOMERS)} SELECT * FROM cur_customers"
TRANSFORM_POLICIES = f"{_chain(*CHAIN_CP)} SELECT * FROM cur_policies"
TRANSFORM_CLAIMS = f"{_chain(CUSTOMERS, POLICIES, CLAIMS)} SELECT * FROM cur_claims"
TRANSFORM_PAYMENTS = f"{_chain(CUSTOMERS, POLICIES, PAYMENTS)} SELECT * FROM cur_payments"

CUSTOMER_VERSION_TIMELINE = f"""WITH {_history_cte(CUSTOMERS)}
SELECT customer_id, customer_name, state, industry, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) IS NULL AS is_current
FROM hist_customers WHERE customer_id IS NOT NULL"""

CLAIM_STATUS_TRANSITIONS = f"""WITH {_history_cte(CLAIMS)},
steps AS (
    SELECT lag(claim_status) OVER w AS from_status, claim_status AS to_status, row_number() OVER w AS k
    FROM hist_claims WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL
    WINDOW w AS (PARTITION BY claim_id, policy_id ORDER BY loaded_at))
SELECT from_status, to_status, count(*) AS transitions FROM steps
WHERE k > 1 AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status"""

# ------------------------------------------------------------------ calendars and the segment mart

_FIRST_PAYMENT = "(SELECT min(payment_date) FROM cur_payments)"
_AS_OF = "(SELECT max(night) FROM nights)"

MONTH_CALENDAR = f"""{_chain(*CHAIN_ALL)},
cal AS (SELECT CAST(unnest(generate_series(date_trunc('month', {_FIRST_PAYMENT}), date_trunc('month', {_AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS month_start)
SELECT month_start, CAST(last_day(month_start) AS DATE) AS month_end, CAST(year(month_start) * 100 + month(month_start) AS INTEGER) AS yearmonth FROM cal"""

QUARTER_CALENDAR = f"""{_chain(*CHAIN_ALL)},
cal AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', {_FIRST_PAYMENT}), date_trunc('quarter', {_AS_OF}), INTERVAL 3 MONTH)) AS DATE) AS quarter_start)
SELECT quarter_start, CAST(quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
       CAST(year(quarter_start) AS VARCHAR) || 'Q' || CAST(quarter(quarter_start) AS VARCHAR) AS yearquarter FROM cal"""

_SEGMENT_MART = f"""{_chain(*CHAIN_ALL)},
cal AS (SELECT CAST(unnest(generate_series(date_trunc('month', {_FIRST_PAYMENT}), date_trunc('month', {_AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS m),
pol AS (SELECT p.policy_id, p.policy_type, c.state, c.industry FROM cur_policies p JOIN cur_customers c ON p.customer_id = c.customer_id),
segs AS (SELECT DISTINCT policy_type, state, industry FROM pol),
facts AS (
    SELECT policy_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, payment_amount AS pay,
           0 AS closed, 0 AS opened, 0 AS pending, 0 AS allc FROM cur_payments
    UNION ALL
    SELECT policy_id, CAST(date_trunc('month', claim_date) AS DATE),
           0, CASE WHEN claim_status = 'CLOSED' THEN claim_amount ELSE 0 END,
           CASE WHEN claim_status = 'OPEN' THEN claim_amount ELSE 0 END,
           CASE WHEN claim_status = 'PENDING' THEN claim_amount ELSE 0 END, claim_amount FROM cur_claims),
sums AS (
    SELECT f.m, p.policy_type, p.state, p.industry, sum(pay) AS pay, sum(closed) AS closed, sum(opened) AS opened,
           sum(pending) AS pending, sum(allc) AS allc
    FROM facts f JOIN pol p ON f.policy_id = p.policy_id GROUP BY ALL),
m3 AS (
    SELECT CAST(year(cal.m) * 100 + month(cal.m) AS INTEGER) AS yearmonth, s.policy_type, s.state, s.industry,
           CAST(coalesce(x.pay, 0) AS DECIMAL(18,2)) AS total_payments,
           CAST(coalesce(x.closed, 0) AS DECIMAL(18,2)) AS closed_claims,
           CAST(coalesce(x.opened, 0) AS DECIMAL(18,2)) AS open_claims,
           CAST(coalesce(x.pending, 0) AS DECIMAL(18,2)) AS pending_claims,
           CAST(coalesce(x.allc, 0) AS DECIMAL(18,2)) AS claims
    FROM cal CROSS JOIN segs s
    LEFT JOIN sums x ON x.m = cal.m AND x.policy_type IS NOT DISTINCT FROM s.policy_type
        AND x.state IS NOT DISTINCT FROM s.state AND x.industry IS NOT DISTINCT FROM s.industry)"""

CLAIMS_PAYMENTS_BY_SEGMENT_MONTH = f"{_SEGMENT_MART} SELECT * FROM m3"

TREND_BY_POLICY_TYPE = f"""{_SEGMENT_MART}
SELECT yearmonth, policy_type, CAST(sum(total_payments) AS DECIMAL(18,2)) AS t_payments,
       CAST(sum(closed_claims) AS DECIMAL(18,2)) AS t_closed_claims, CAST(sum(open_claims) AS DECIMAL(18,2)) AS t_open_claims,
       CAST(sum(pending_claims) AS DECIMAL(18,2)) AS t_pending_claims, CAST(sum(claims) AS DECIMAL(18,2)) AS t_claims
FROM m3 GROUP BY yearmonth, policy_type"""

TREND_BY_STATE = f"""{_SEGMENT_MART}
SELECT yearmonth, state, CAST(sum(total_payments) AS DECIMAL(18,2)) AS t_payments, CAST(sum(claims) AS DECIMAL(18,2)) AS t_claims
FROM m3 GROUP BY yearmonth, state"""

TREND_BY_INDUSTRY = f"""{_SEGMENT_MART}
SELECT yearmonth, industry, CAST(sum(total_payments) AS DECIMAL(18,2)) AS t_payments, CAST(sum(claims) AS DECIMAL(18,2)) AS t_claims
FROM m3 GROUP BY yearmonth, industry"""

# ------------------------------------------------------------------ quality reports

OUT_OF_TERM_CLAIMS = f"""{_chain(CUSTOMERS, POLICIES, CLAIMS)},
j AS (
    SELECT p.policy_type, c.claim_amount,
           c.claim_date IS NOT NULL AND p.effective_date IS NOT NULL AND p.expiration_date IS NOT NULL
           AND (c.claim_date < p.effective_date OR c.claim_date > p.expiration_date) AS oot
    FROM cur_claims c JOIN cur_policies p ON c.policy_id = p.policy_id)
SELECT policy_type, count(*) AS claims, count(*) FILTER (WHERE oot) AS out_of_term,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE oot), 0) AS DECIMAL(18,2)) AS out_of_term_amount
FROM j GROUP BY policy_type"""

POLICIES_WITHOUT_PAYMENTS = f"""{_chain(*CHAIN_ALL)}
SELECT policy_id, customer_id, policy_type, premium FROM cur_policies p
WHERE NOT EXISTS (SELECT 1 FROM cur_payments x WHERE x.policy_id = p.policy_id)"""

# ------------------------------------------------------------------ totals, marts and reports

CHAIN_FULL = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS, ENDORSEMENTS)


def ratio(num: str, den: str) -> str:
    """Exact half-up rounding of num / den to 8 places, null for a zero divisor (integer cents)."""
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * 100000000 + abs({d})) // (2 * abs({d}))) AS DECIMAL(28,0)) * 0.00000001 AS DECIMAL(20,8)) END"
    )


def _m(expr: str, name: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(18,2)) AS {name}"


LEDGER = """ledger AS (
    SELECT policy_id, payment_date AS d, payment_amount AS pay, NULL AS endo, 0 AS closed, 0 AS opened, 0 AS pending, 0 AS allc
    FROM cur_payments
    UNION ALL
    SELECT policy_id, endorsement_date, 0, endorsement_amount, 0, 0, 0, 0 FROM cur_endorsements
    UNION ALL
    SELECT policy_id, claim_date, 0, 0, CASE WHEN claim_status = 'CLOSED' THEN claim_amount ELSE 0 END,
        CASE WHEN claim_status = 'OPEN' THEN claim_amount ELSE 0 END,
        CASE WHEN claim_status = 'PENDING' THEN claim_amount ELSE 0 END, claim_amount FROM cur_claims)"""


def _totals(where: str = "") -> str:
    return f"""totals AS (
    SELECT p.policy_id, p.premium, p.customer_id, p.policy_type,
        {_m('s.pay', 'total_payments')}, {_m('s.endo', 'total_endorsements')},
        {_m('s.closed', 'closed_claims')}, {_m('s.opened', 'open_claims')}, {_m('s.pending', 'pending_claims')},
        {_m('s.allc', 'total_claims')}
    FROM cur_policies p LEFT JOIN (
        SELECT policy_id, sum(pay) AS pay, sum(endo) AS endo, sum(closed) AS closed, sum(opened) AS opened,
               sum(pending) AS pending, sum(allc) AS allc
        FROM ledger {where} GROUP BY policy_id) s ON p.policy_id = s.policy_id)"""


_TOTALS_SELECT = """SELECT policy_id, premium, total_payments, total_endorsements,
    CAST(total_payments + total_endorsements AS DECIMAL(18,2)) AS total_pe, closed_claims, open_claims, pending_claims,
    total_claims, CAST(total_payments + total_endorsements - total_claims AS DECIMAL(18,2)) AS net_income FROM totals"""

POLICY_TOTALS_ALL = f"{_chain(*CHAIN_FULL)},\n{LEDGER},\n{_totals()}\n{_TOTALS_SELECT}"
_IN_2025 = "WHERE d BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
POLICY_TOTALS_RANGE = f"{_chain(*CHAIN_FULL)},\n{LEDGER},\n{_totals(_IN_2025)}\n{_TOTALS_SELECT}"


def _type_row(keys: str, src: str) -> str:
    pe = "type_total_payments + type_total_endorsements"
    return f"""SELECT {keys}, type_total_payments, type_total_endorsements, CAST({pe} AS DECIMAL(18,2)) AS type_payments_endorsements,
    closed_claims, open_claims, pending_claims, type_claims, CAST({pe} - type_claims AS DECIMAL(18,2)) AS net_income,
    {ratio('closed_claims + open_claims + pending_claims', pe)} AS loss_ratio FROM {src}"""


_M1 = f"""{_chain(*CHAIN_FULL)},
{LEDGER},
{_totals()},
m1_sums AS (
    SELECT policy_type, {_m('sum(total_payments)', 'type_total_payments')}, {_m('sum(total_endorsements)', 'type_total_endorsements')},
        {_m('sum(closed_claims)', 'closed_claims')}, {_m('sum(open_claims)', 'open_claims')},
        {_m('sum(pending_claims)', 'pending_claims')}, {_m('sum(total_claims)', 'type_claims')}
    FROM totals GROUP BY policy_type),
m1 AS ({_type_row('policy_type', 'm1_sums')})"""

LOSS_RATIO_BY_POLICY_TYPE = f"{_M1} SELECT * FROM m1"
RANK_POLICY_TYPES = f"{_M1} SELECT policy_type, loss_ratio FROM m1 ORDER BY loss_ratio DESC NULLS LAST, policy_type ASC NULLS LAST"

_M2 = f"""{_chain(*CHAIN_FULL)},
{LEDGER},
cal AS (SELECT CAST(unnest(generate_series(date_trunc('month', {_FIRST_PAYMENT}), date_trunc('month', {_AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS m),
types AS (SELECT DISTINCT policy_type FROM cur_policies),
msums AS (
    SELECT CAST(date_trunc('month', l.d) AS DATE) AS m, p.policy_type, sum(pay) AS pay, sum(endo) AS endo, sum(closed) AS closed,
        sum(opened) AS opened, sum(pending) AS pending, sum(allc) AS allc
    FROM ledger l JOIN cur_policies p ON l.policy_id = p.policy_id GROUP BY ALL),
m2_sums AS (
    SELECT CAST(year(cal.m) * 100 + month(cal.m) AS INTEGER) AS yearmonth, t.policy_type,
        {_m('x.pay', 'type_total_payments')}, {_m('x.endo', 'type_total_endorsements')}, {_m('x.closed', 'closed_claims')},
        {_m('x.opened', 'open_claims')}, {_m('x.pending', 'pending_claims')}, {_m('x.allc', 'type_claims')}
    FROM cal CROSS JOIN types t LEFT JOIN msums x ON x.m = cal.m AND x.policy_type IS NOT DISTINCT FROM t.policy_type),
m2 AS ({_type_row('yearmonth, policy_type', 'm2_sums')})"""

LOSS_RATIO_BY_POLICY_TYPE_MONTH = f"{_M2} SELECT * FROM m2"
MONTHLY_LOSS_RATIO_FOR_YEAR = f"{_M2} SELECT yearmonth, policy_type, loss_ratio FROM m2 WHERE yearmonth BETWEEN 202501 AND 202512"
BREAK_EVEN_FLAGS = f"{_M2} SELECT yearmonth, policy_type, loss_ratio, loss_ratio > 1 AS above_break_even FROM m2"

_M4 = f"""{_chain(*CHAIN_FULL)},
{LEDGER},
{_totals()},
m4_sums AS (
    SELECT c.customer_id, c.customer_name, c.state, c.industry, t.policy_type,
        {_m('sum(t.total_payments)', 'total_payments')}, {_m('sum(t.total_endorsements)', 'total_endorsements')},
        {_m('sum(t.closed_claims)', 'closed_claims')}, {_m('sum(t.open_claims)', 'open_claims')},
        {_m('sum(t.pending_claims)', 'pending_claims')}, {_m('sum(t.total_claims)', 'claims')}
    FROM totals t JOIN cur_customers c ON t.customer_id = c.customer_id GROUP BY ALL),
m4 AS (
    SELECT customer_id, customer_name, state, industry, policy_type, total_payments, total_endorsements,
        CAST(total_payments + total_endorsements AS DECIMAL(18,2)) AS payments_endorsements, closed_claims, open_claims,
        pending_claims, claims, CAST(total_payments + total_endorsements - claims AS DECIMAL(18,2)) AS net_income
    FROM m4_sums)"""

CUSTOMER_RISK = f"{_M4} SELECT * FROM m4"


def _risk(key_expr: str, key: str, tail: str = "") -> str:
    pe = "t_payments + t_endorsements"
    return f"""{_M4},
r AS (
    SELECT {key_expr} AS {key}, {_m('sum(total_payments)', 't_payments')}, {_m('sum(total_endorsements)', 't_endorsements')},
        {_m('sum(closed_claims)', 't_closed_claims')}, {_m('sum(open_claims)', 't_open_claims')},
        {_m('sum(pending_claims)', 't_pending_claims')}
    FROM m4 GROUP BY ALL)
SELECT *, {ratio('t_closed_claims + t_open_claims + t_pending_claims', pe)} AS loss_ratio FROM r {tail}"""


RISK_BY_STATE = _risk("state", "state")
RISK_BY_INDUSTRY = _risk("industry", "industry")
TOP_RISK_STATE_INDUSTRY = _risk(
    "state || ' - ' || industry", "state_industry", "ORDER BY loss_ratio DESC NULLS LAST, state_industry ASC NULLS LAST LIMIT 10"
)
TOP_RISK_STATE_POLICY_TYPE = _risk(
    "state || ' - ' || policy_type", "state_policy_type",
    "ORDER BY loss_ratio DESC NULLS LAST, state_policy_type ASC NULLS LAST LIMIT 10",
)

MART_RECONCILIATION = f"""{_M1},
m4t AS (
    SELECT c.customer_id, t.policy_type, t.total_payments + t.total_endorsements AS pe, t.total_claims
    FROM totals t JOIN cur_customers c ON t.customer_id = c.customer_id),
m4s AS (SELECT policy_type, sum(pe) AS pe, sum(total_claims) AS claims FROM m4t GROUP BY policy_type)
SELECT m1.policy_type, m1.type_payments_endorsements AS m1_pe, {_m('s.pe', 'm4_pe')},
    m1.type_claims AS m1_claims, {_m('s.claims', 'm4_claims')},
    m1.type_payments_endorsements = CAST(coalesce(s.pe, 0) AS DECIMAL(18,2)) AND m1.type_claims = CAST(coalesce(s.claims, 0) AS DECIMAL(18,2)) AS matches
FROM m1 LEFT JOIN m4s s ON s.policy_type IS NOT DISTINCT FROM m1.policy_type"""

_M5 = f"""{_chain(*CHAIN_FULL)},
{LEDGER},
calq AS (SELECT CAST(unnest(generate_series(date_trunc('quarter', {_FIRST_PAYMENT}), date_trunc('quarter', {_AS_OF}), INTERVAL 3 MONTH)) AS DATE) AS q),
inforce AS (
    SELECT p.policy_id, c.customer_id, c.customer_name, calq.q
    FROM cur_policies p JOIN cur_customers c ON p.customer_id = c.customer_id
    JOIN calq ON p.effective_date <= CAST(calq.q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AND p.expiration_date >= calq.q),
qsums AS (
    SELECT policy_id, CAST(date_trunc('quarter', d) AS DATE) AS q, sum(pay) AS pay, sum(endo) AS endo, sum(closed) AS closed,
        sum(opened) AS opened, sum(pending) AS pending, sum(allc) AS allc
    FROM ledger GROUP BY ALL),
m5_sums AS (
    SELECT i.policy_id, CAST(i.customer_id AS VARCHAR) AS customer_id, i.customer_name,
        CAST(year(i.q) AS VARCHAR) || 'Q' || CAST(quarter(i.q) AS VARCHAR) AS yearquarter,
        {_m('x.pay', 'total_payments')}, {_m('x.endo', 'total_endorsements')}, {_m('x.closed', 'closed_claims')},
        {_m('x.opened', 'open_claims')}, {_m('x.pending', 'pending_claims')}, {_m('x.allc', 'claims')}
    FROM inforce i LEFT JOIN qsums x ON x.policy_id = i.policy_id AND x.q = i.q),
m5 AS (
    SELECT policy_id, customer_id, customer_name, yearquarter, total_payments, total_endorsements,
        CAST(total_payments + total_endorsements AS DECIMAL(18,2)) AS payments_endorsements, closed_claims, open_claims,
        pending_claims, claims, CAST(total_payments + total_endorsements - claims AS DECIMAL(18,2)) AS net_income,
        {ratio('closed_claims + open_claims + pending_claims', 'total_payments + total_endorsements')} AS loss_ratio
    FROM m5_sums)"""

QUARTERLY_POLICY_DATA = f"{_M5} SELECT * FROM m5"
QUARTERLY_EXPOSURE = f"""{_M5}
SELECT yearquarter, {_m('sum(net_income)', 'net_income')}, {_m('sum(claims)', 'claims')},
    {_m('sum(payments_endorsements)', 'payments_endorsements')} FROM m5 GROUP BY yearquarter"""
QUARTERLY_EXPOSURE_BY_CUSTOMER = f"""{_M5}
SELECT customer_name, yearquarter, {_m('sum(net_income)', 'net_income')}, {_m('sum(claims)', 'claims')},
    {_m('sum(payments_endorsements)', 'payments_endorsements')} FROM m5 GROUP BY customer_name, yearquarter"""

_AUDIT = f"""{_chain(*CHAIN_FULL)},
findings AS (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id, 'expiration_date before effective_date' AS reason,
        'transform data and alert' AS action_taken FROM hist_policies WHERE expiration_date < effective_date
    UNION ALL
    SELECT 'trn_payments', payment_id, 'negative or zero value', 'remove from transform and alert' FROM hist_payments
    WHERE payment_amount <= 0
    UNION ALL
    SELECT 'trn_policies', policy_id, 'missing parent in trn_customers ' || CAST(customer_id AS VARCHAR), 'record not transformed'
    FROM hist_policies h WHERE customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.customer_id = h.customer_id)
    UNION ALL
    SELECT 'trn_claims', claim_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed'
    FROM hist_claims h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_payments', payment_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed'
    FROM hist_payments h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_endorsements', endorsement_id, CAST(NULL AS VARCHAR), 'record not transformed'
    FROM hist_endorsements h WHERE policy_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM hist_policies p WHERE p.policy_id = h.policy_id)),
log AS (SELECT DISTINCT * FROM findings)"""

AUDIT_LOG = f"{_AUDIT} SELECT * FROM log"
AUDIT_SUMMARY = f"""{_AUDIT}
SELECT table_name, regexp_replace(reason, ' -?[0-9]+$', '') AS reason_kind, action_taken, count(*) AS findings,
    count(DISTINCT table_id) AS ids FROM log GROUP BY ALL"""

ORPHAN_ENDORSEMENTS_STRICT = f"""{_chain(*CHAIN_FULL)}
SELECT DISTINCT 'trn_endorsements' AS table_name, endorsement_id AS table_id,
    'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR) AS reason, 'record not transformed' AS action_taken
FROM hist_endorsements h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies p WHERE p.policy_id = h.policy_id)"""

ENDORSEMENT_SIGN_ANOMALIES = f"""{_chain(*CHAIN_FULL)}
SELECT endorsement_id, policy_id, endorsement_type, endorsement_amount FROM cur_endorsements
WHERE (endorsement_type = 'Coverage Increase' AND endorsement_amount < 0)
   OR (endorsement_type IN ('Coverage Decrease', 'Cancellation') AND endorsement_amount > 0)"""

TRANSFORM_ENDORSEMENTS = f"{_chain(*CHAIN_FULL)} SELECT * FROM cur_endorsements"
COLLECT_ENDORSEMENTS = f"WITH {ENDORSEMENTS_TYPED},\n{_history_cte(ENDORSEMENTS)} SELECT * FROM hist_endorsements"

REFERENCE_SQL = {
    "collect_endorsements": COLLECT_ENDORSEMENTS,
    "transform_endorsements": TRANSFORM_ENDORSEMENTS,
    "policy_totals_all": POLICY_TOTALS_ALL,
    "policy_totals_range": POLICY_TOTALS_RANGE,
    "loss_ratio_by_policy_type": LOSS_RATIO_BY_POLICY_TYPE,
    "rank_policy_types": RANK_POLICY_TYPES,
    "loss_ratio_by_policy_type_month": LOSS_RATIO_BY_POLICY_TYPE_MONTH,
    "monthly_loss_ratio_for_year": MONTHLY_LOSS_RATIO_FOR_YEAR,
    "break_even_flags": BREAK_EVEN_FLAGS,
    "customer_risk": CUSTOMER_RISK,
    "risk_by_state": RISK_BY_STATE,
    "risk_by_industry": RISK_BY_INDUSTRY,
    "top_risk_state_industry": TOP_RISK_STATE_INDUSTRY,
    "top_risk_state_policy_type": TOP_RISK_STATE_POLICY_TYPE,
    "mart_reconciliation": MART_RECONCILIATION,
    "quarterly_policy_data": QUARTERLY_POLICY_DATA,
    "quarterly_exposure": QUARTERLY_EXPOSURE,
    "quarterly_exposure_by_customer": QUARTERLY_EXPOSURE_BY_CUSTOMER,
    "audit_log": AUDIT_LOG,
    "audit_summary": AUDIT_SUMMARY,
    "orphan_endorsements_strict": ORPHAN_ENDORSEMENTS_STRICT,
    "endorsement_sign_anomalies": ENDORSEMENT_SIGN_ANOMALIES,
    "collect_customers": COLLECT_CUSTOMERS,
    "collect_policies": COLLECT_POLICIES,
    "collect_claims": COLLECT_CLAIMS,
    "collect_payments": COLLECT_PAYMENTS,
    "transform_customers": TRANSFORM_CUSTOMERS,
    "transform_policies": TRANSFORM_POLICIES,
    "transform_claims": TRANSFORM_CLAIMS,
    "transform_payments": TRANSFORM_PAYMENTS,
    "customer_version_timeline": CUSTOMER_VERSION_TIMELINE,
    "claim_status_transitions": CLAIM_STATUS_TRANSITIONS,
    "month_calendar": MONTH_CALENDAR,
    "quarter_calendar": QUARTER_CALENDAR,
    "claims_payments_by_segment_month": CLAIMS_PAYMENTS_BY_SEGMENT_MONTH,
    "trend_by_policy_type": TREND_BY_POLICY_TYPE,
    "trend_by_state": TREND_BY_STATE,
    "trend_by_industry": TREND_BY_INDUSTRY,
    "out_of_term_claims": OUT_OF_TERM_CLAIMS,
    "policies_without_payments": POLICIES_WITHOUT_PAYMENTS,
}

# ------------------------------------------------------------------ landing files

# One CSV field, as in the Spark reader; here every field is matched with its leading comma.
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_CSV_LINE = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*"
_LANDING_PREFIX = {"customers": "customers_", "policies": "policies_", "claims": "claims_", "payments": "payments_"}


def _typed_sql(t: str, dtype) -> str:
    from pyspark.sql import types as T

    if isinstance(dtype, T.LongType):
        return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    if isinstance(dtype, T.DateType):
        return (
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
        )
    if isinstance(dtype, T.DecimalType):
        return (
            rf"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(round(TRY_CAST("
            rf"regexp_extract({t}, '^(-?[0-9]+(\.[0-9]{{0,3}})?)', 1) AS DECIMAL(20,3)), 2) AS DECIMAL({dtype.precision},{dtype.scale})) END"
        )
    return t


def _csv_parse(e: Entity) -> str:
    """CTE ``parsed_<entity>``: the entity's data lines with typed columns and ``reason``."""
    n = len(e.fields)
    unquote = (
        "list_transform(raw, lambda f: CASE WHEN f LIKE '\"%' THEN nullif(replace(f[2:length(f) - 1], '\"\"', '\"'), '') "
        "WHEN f = '' OR f = 'NULL' THEN NULL ELSE f END)"
    )
    texts = ", ".join(f"f[{i + 1}] AS t_{c}" for i, (c, _) in enumerate(e.fields))
    typed = []
    for c, t in e.fields:
        expr = _typed_sql(f"t_{c}", t)
        if c == "state":
            expr = f"CASE WHEN length(t_{c}) <= 2 THEN t_{c} END"
        typed.append(f"{expr} AS {c}")
    checks = " ".join(f"WHEN t_{c} IS NOT NULL AND {c} IS NULL THEN 'bad {c}'" for c, _ in e.fields)
    return f"""lines_{e.name} AS (
    SELECT file_name, line_no, line FROM landing_files WHERE starts_with(file_name, '{_LANDING_PREFIX[e.name]}') AND line_no <> 1),
split_{e.name} AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_LINE}') THEN regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1) END AS raw
    FROM lines_{e.name}),
texts_{e.name} AS (SELECT file_name, line_no, line, raw, f, {texts} FROM (SELECT *, {unquote} AS f FROM split_{e.name})),
typed_{e.name} AS (SELECT file_name, line_no, line, raw, f, {", ".join(f"t_{c}" for c in e.columns)}, {", ".join(typed)} FROM texts_{e.name}),
parsed_{e.name} AS (
    SELECT *, CASE WHEN raw IS NULL THEN 'malformed quoting'
        WHEN len(f) <> {n} THEN 'expected {n} fields, found ' || CAST(len(f) AS VARCHAR) {checks} END AS reason
    FROM typed_{e.name})"""


_JSON_PARSE = r"""lines_endorsements AS (
    SELECT file_name, line_no, line, regexp_replace(line, ',$', '') AS doc FROM landing_files
    WHERE starts_with(file_name, 'endorsements_') AND line NOT IN ('[', ']')),
jtext AS (
    SELECT *, json_valid(doc) AS ok,
        CASE WHEN json_valid(doc) THEN json_type(doc) END AS k_doc,
        CASE WHEN json_valid(doc) THEN nullif(nullif(json_extract_string(doc, '$.endorsement_id'), ''), 'NULL') END AS t_id,
        CASE WHEN json_valid(doc) THEN nullif(nullif(json_extract_string(doc, '$.policy_id'), ''), 'NULL') END AS t_pol,
        CASE WHEN json_valid(doc) THEN nullif(nullif(json_extract_string(doc, '$.endorsement_type'), ''), 'NULL') END AS t_type,
        CASE WHEN json_valid(doc) THEN json_type(doc, '$.endorsement_type') END AS k_type,
        CASE WHEN json_valid(doc) THEN nullif(nullif(json_extract_string(doc, '$.endorsement_date'), ''), 'NULL') END AS t_date,
        CASE WHEN json_valid(doc) THEN json_type(doc, '$.endorsement_date') END AS k_date,
        CASE WHEN json_valid(doc) THEN nullif(nullif(json_extract_string(doc, '$.endorsement_amount'), ''), 'NULL') END AS t_amt
    FROM lines_endorsements),
jtyped AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS endorsement_id,
        CASE WHEN regexp_full_match(t_pol, '-?[0-9]+') THEN TRY_CAST(t_pol AS BIGINT) END AS policy_id,
        CASE WHEN k_type = 'VARCHAR' THEN t_type END AS endorsement_type,
        CASE WHEN k_date = 'VARCHAR' AND regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS endorsement_date,
        CASE WHEN regexp_full_match(t_amt, '-?[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(round(TRY_CAST(regexp_extract(t_amt, '^(-?[0-9]+(\.[0-9]{0,3})?)', 1) AS DECIMAL(20,3)), 2) AS DECIMAL(8,2))
        END AS endorsement_amount
    FROM jtext),
parsed_endorsements AS (
    SELECT *, CASE WHEN NOT ok THEN 'bad JSON' WHEN k_doc <> 'OBJECT' THEN 'not a JSON object'
        WHEN (k_type IS NOT NULL AND k_type NOT IN ('VARCHAR', 'NULL')) OR (k_date IS NOT NULL AND k_date NOT IN ('VARCHAR', 'NULL'))
            THEN 'field of the wrong JSON type'
        WHEN t_id IS NOT NULL AND endorsement_id IS NULL THEN 'bad endorsement_id'
        WHEN t_pol IS NOT NULL AND policy_id IS NULL THEN 'bad policy_id'
        WHEN t_date IS NOT NULL AND endorsement_date IS NULL THEN 'bad endorsement_date'
        WHEN t_amt IS NOT NULL AND endorsement_amount IS NULL THEN 'bad endorsement_amount' END AS reason
    FROM jtyped)"""

_CSV_ENTITIES = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS)
_ALL_PARSED = "WITH " + ",\n".join([_csv_parse(e) for e in _CSV_ENTITIES] + [_JSON_PARSE])


def _load(e: Entity) -> str:
    head = f"WITH {_JSON_PARSE}" if e is ENDORSEMENTS else f"WITH {_csv_parse(e)}"
    return f"{head}\nSELECT {', '.join(e.columns)} FROM parsed_{e.name} WHERE reason IS NULL"


LOAD_CUSTOMER_FILE = _load(CUSTOMERS)
LOAD_POLICY_FILE = _load(POLICIES)
LOAD_CLAIM_FILE = _load(CLAIMS)
LOAD_PAYMENT_FILE = _load(PAYMENTS)
LOAD_ENDORSEMENT_FILE = _load(ENDORSEMENTS)

_ALL_LINES = " UNION ALL ".join(
    f"SELECT file_name, line_no, line, reason FROM parsed_{e.name}" for e in (*_CSV_ENTITIES, ENDORSEMENTS)
)

LOAD_REJECTS_REPORT = f"{_ALL_PARSED},\nall_lines AS ({_ALL_LINES})\nSELECT * FROM all_lines WHERE reason IS NOT NULL"

LANDING_FILE_SUMMARY = f"""{_ALL_PARSED},
all_lines AS ({_ALL_LINES}),
counted AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded_rows FROM all_lines GROUP BY file_name)
SELECT f.file_name, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.loaded_rows, 0) AS loaded_rows,
    coalesce(c.data_lines, 0) - coalesce(c.loaded_rows, 0) AS rejected_lines
FROM (SELECT DISTINCT file_name FROM landing_files) f LEFT JOIN counted c ON c.file_name = f.file_name"""

REFERENCE_SQL.update(
    {
    }
)

# ------------------------------------------------------------------ lineage, quality and streaming results

import re as _re  # noqa: E402

_BASE_TABLES = ("customer_snapshots", "policy_snapshots", "claim_snapshots", "payment_snapshots", "endorsement_docs")
_CTE_WORDS = r"\b(nights|edocs|etext|etyped|endorsements_typed|(?:hist|cand|avail|cur)_[a-z]+)\b"
# The night before the last one, over all snapshot tables.
_PREVIOUS_NIGHT = "(SELECT max(night) FROM nights WHERE night < (SELECT max(night) FROM nights))"


def _earlier(*entities: Entity) -> str:
    """CTEs of the chain as it stood after the previous night; every name ends in ``_e``."""
    body = _chain(*entities)[len("WITH "):]
    body = _re.sub(_CTE_WORDS, lambda m: m.group(1) + "_e", body)
    for t in _BASE_TABLES:
        body = _re.sub(rf"\b{t}\b", f"{t}_e", body)
    cuts = ",\n".join(
        f"{t}_e AS (SELECT * FROM {t} WHERE CAST(snapshot_at AS DATE) <= {_PREVIOUS_NIGHT})" for t in _BASE_TABLES
    )
    return f"{cuts},\n{body}"


CURATED_CUSTOMERS_AS_OF = f"{_chain(CUSTOMERS)},\n{_earlier(CUSTOMERS)}\nSELECT * FROM cur_customers_e"

APPEND_NEW_FINDINGS = f"""{_AUDIT},
{_earlier(*CHAIN_FULL)},
findings_e AS (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id, 'expiration_date before effective_date' AS reason,
        'transform data and alert' AS action_taken FROM hist_policies_e WHERE expiration_date < effective_date
    UNION ALL
    SELECT 'trn_payments', payment_id, 'negative or zero value', 'remove from transform and alert' FROM hist_payments_e
    WHERE payment_amount <= 0
    UNION ALL
    SELECT 'trn_policies', policy_id, 'missing parent in trn_customers ' || CAST(customer_id AS VARCHAR), 'record not transformed'
    FROM hist_policies_e h WHERE customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM cur_customers_e c WHERE c.customer_id = h.customer_id)
    UNION ALL
    SELECT 'trn_claims', claim_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed'
    FROM hist_claims_e h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies_e p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_payments', payment_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed'
    FROM hist_payments_e h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies_e p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_endorsements', endorsement_id, CAST(NULL AS VARCHAR), 'record not transformed'
    FROM hist_endorsements_e h WHERE policy_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM hist_policies_e p WHERE p.policy_id = h.policy_id))
SELECT * FROM log l WHERE NOT EXISTS (
    SELECT 1 FROM findings_e e WHERE e.table_name = l.table_name AND e.table_id = l.table_id
        AND e.reason = l.reason AND e.action_taken = l.action_taken)"""

FINDING_FIRST_SEEN = f"""{_chain(*CHAIN_FULL)},
seen AS (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id, 'expiration_date before effective_date' AS reason,
        'transform data and alert' AS action_taken, loaded_at FROM hist_policies WHERE expiration_date < effective_date
    UNION ALL
    SELECT 'trn_payments', payment_id, 'negative or zero value', 'remove from transform and alert', loaded_at FROM hist_payments
    WHERE payment_amount <= 0
    UNION ALL
    SELECT 'trn_policies', policy_id, 'missing parent in trn_customers ' || CAST(customer_id AS VARCHAR), 'record not transformed', loaded_at
    FROM hist_policies h WHERE customer_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.customer_id = h.customer_id)
    UNION ALL
    SELECT 'trn_claims', claim_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed', loaded_at
    FROM hist_claims h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_payments', payment_id, 'missing parent in trn_policies ' || CAST(policy_id AS VARCHAR), 'record not transformed', loaded_at
    FROM hist_payments h WHERE policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_policies p WHERE p.policy_id = h.policy_id)
    UNION ALL
    SELECT 'trn_endorsements', endorsement_id, CAST(NULL AS VARCHAR), 'record not transformed', loaded_at
    FROM hist_endorsements h WHERE policy_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM hist_policies p WHERE p.policy_id = h.policy_id))
SELECT table_name, table_id, reason, min(loaded_at) AS first_seen FROM seen WHERE table_id IS NOT NULL
GROUP BY table_name, table_id, reason, action_taken"""


def _source(e: Entity) -> str:
    return "endorsements_typed" if e is ENDORSEMENTS else e.snapshot_table


_ALL_ENTITIES = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS, ENDORSEMENTS)


def _changes(e: Entity) -> str:
    n = e.name
    return f"""ch_h_{n} AS (SELECT {e.key} AS id, CAST(loaded_at AS DATE) AS night FROM hist_{n} WHERE {e.key} IS NOT NULL),
ch_f_{n} AS (SELECT id, min(night) AS first FROM ch_h_{n} GROUP BY id),
ch_x_{n} AS (SELECT night, row_number() OVER (ORDER BY night) AS i FROM (SELECT DISTINCT CAST(snapshot_at AS DATE) AS night FROM {_source(e)})),
ch_p_{n} AS (
    SELECT DISTINCT s.{e.key} AS id, x.i FROM {_source(e)} s JOIN ch_x_{n} x ON x.night = CAST(s.snapshot_at AS DATE)
    WHERE s.{e.key} IS NOT NULL),
ch_v_{n} AS (
    SELECT a.i + 1 AS i, count(*) AS vanished FROM ch_p_{n} a
    WHERE NOT EXISTS (SELECT 1 FROM ch_p_{n} b WHERE b.id = a.id AND b.i = a.i + 1) GROUP BY a.i + 1),
ch_c_{n} AS (
    SELECT h.night, count(DISTINCT CASE WHEN h.night = f.first THEN h.id END) AS new_ids,
        count(DISTINCT CASE WHEN h.night > f.first THEN h.id END) AS changed_ids
    FROM ch_h_{n} h JOIN ch_f_{n} f ON f.id = h.id GROUP BY h.night),
ch_{n} AS (
    SELECT '{e.history_table}' AS table_name, x.night, coalesce(c.new_ids, 0) AS new_ids, coalesce(c.changed_ids, 0) AS changed_ids,
        coalesce(v.vanished, 0) AS vanished_ids
    FROM ch_x_{n} x LEFT JOIN ch_c_{n} c ON c.night = x.night LEFT JOIN ch_v_{n} v ON v.i = x.i)"""


DAILY_CHANGE_SUMMARY = (
    f"{_chain(*CHAIN_FULL)},\n"
    + ",\n".join(_changes(e) for e in _ALL_ENTITIES)
    + "\n"
    + " UNION ALL ".join(f"SELECT * FROM ch_{e.name}" for e in _ALL_ENTITIES)
)


def _dups(e: Entity) -> str:
    cols = ", ".join(e.columns)
    return f"""SELECT '{e.snapshot_table}' AS table_name, c.snapshot_at, c.id, c.copies, v.versions FROM (
        SELECT snapshot_at, {e.key} AS id, count(*) AS copies FROM {_source(e)} WHERE {e.key} IS NOT NULL GROUP BY ALL) c
    JOIN (SELECT snapshot_at, {e.key} AS id, count(*) AS versions FROM (SELECT DISTINCT snapshot_at, {cols} FROM {_source(e)}
        WHERE {e.key} IS NOT NULL) GROUP BY ALL) v ON v.snapshot_at = c.snapshot_at AND v.id = c.id
    WHERE c.copies >= 2"""


SNAPSHOT_DUPLICATE_KEYS = f"WITH {ENDORSEMENTS_TYPED}\n" + "\nUNION ALL\n".join(_dups(e) for e in _ALL_ENTITIES)

VANISHED_RECORDS = f"{_chain(*CHAIN_FULL)}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{e.curated_table}' AS table_name, {e.key} AS id, loaded_at AS last_loaded_at FROM cur_{e.name} c
    WHERE {e.key} IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {_source(e)} s WHERE s.{e.key} = c.{e.key} AND CAST(s.snapshot_at AS DATE) = (SELECT max(night) FROM nights))"""
    for e in _ALL_ENTITIES
)


def _first_seen(e: Entity) -> str:
    return f"fs_{e.name} AS (SELECT {e.key} AS id, min(CAST(snapshot_at AS DATE)) AS first_seen FROM {_source(e)} WHERE {e.key} IS NOT NULL GROUP BY ALL)"


LATE_PARENT_ADMISSIONS = (
    f"{_chain(*CHAIN_FULL)},\n"
    + ",\n".join(_first_seen(e) for e in _ALL_ENTITIES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{e.curated_table}' AS table_name, c.{e.key} AS id, c.{e.fk} AS parent_id, a.first_seen, b.first_seen AS parent_first_seen
    FROM cur_{e.name} c JOIN fs_{e.name} a ON a.id = c.{e.key} JOIN fs_{e.parent} b ON b.id = c.{e.fk}
    WHERE b.first_seen > a.first_seen"""
        for e in _ALL_ENTITIES
        if e.parent
    )
)


def _integrity(e: Entity) -> str:
    parts = [
        f"""SELECT '{e.curated_table}' AS table_name, 'duplicate id' AS check_name,
        CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM cur_{e.name} WHERE {e.key} IS NOT NULL GROUP BY {e.key}) WHERE n > 1), 0) AS BIGINT) AS violations""",
        f"SELECT '{e.curated_table}', 'null id', (SELECT count(*) FROM cur_{e.name} WHERE {e.key} IS NULL)",
    ]
    if e.parent:
        p = next(x for x in _ALL_ENTITIES if x.name == e.parent)
        parts.append(
            f"""SELECT '{e.curated_table}', 'missing parent', (SELECT count(*) FROM cur_{e.name} c
            WHERE NOT EXISTS (SELECT 1 FROM cur_{p.name} x WHERE x.{p.key} = c.{e.fk}))"""
        )
    return "\nUNION ALL\n".join(parts)


CURATED_INTEGRITY_CHECK = f"{_chain(*CHAIN_FULL)}\n" + "\nUNION ALL\n".join(_integrity(e) for e in _ALL_ENTITIES)

_PAIRS = f"""{_SEGMENT_MART},
pairs AS (SELECT policy_type, state, CAST(sum(total_payments) - sum(claims) AS DECIMAL(18,2)) AS net_diff FROM m3 GROUP BY ALL),
best AS (SELECT 'best' AS side, policy_type, state, net_diff FROM pairs
    ORDER BY net_diff DESC NULLS LAST, policy_type ASC NULLS LAST, state ASC NULLS LAST LIMIT 5),
worst AS (SELECT 'worst' AS side, policy_type, state, net_diff FROM pairs
    ORDER BY net_diff ASC NULLS LAST, policy_type ASC NULLS LAST, state ASC NULLS LAST LIMIT 5),
bw AS (SELECT * FROM best UNION ALL SELECT * FROM worst)"""

BEST_WORST_SEGMENTS = f"{_PAIRS} SELECT * FROM bw"
BEST_WORST_SEGMENT_TREND = f"""{_PAIRS}
SELECT m3.yearmonth, m3.policy_type, m3.state, m3.policy_type || ' - ' || m3.state AS label,
    CAST(sum(m3.total_payments) AS DECIMAL(18,2)) AS t_payments, CAST(sum(m3.claims) AS DECIMAL(18,2)) AS t_claims
FROM m3 JOIN bw ON bw.policy_type = m3.policy_type AND bw.state = m3.state GROUP BY ALL"""

TOP_RISK_CUSTOMERS = f"""{_M4},
r AS (
    SELECT customer_id, customer_name, {_m('sum(total_payments)', 't_payments')}, {_m('sum(total_endorsements)', 't_endorsements')},
        {_m('sum(closed_claims)', 't_closed_claims')}, {_m('sum(open_claims)', 't_open_claims')},
        {_m('sum(pending_claims)', 't_pending_claims')}
    FROM m4 GROUP BY ALL),
rr AS (SELECT *, {ratio('t_closed_claims + t_open_claims + t_pending_claims', 't_payments + t_endorsements')} AS loss_ratio FROM r)
SELECT * FROM rr WHERE loss_ratio > 1
ORDER BY loss_ratio DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST LIMIT 10"""

LARGEST_CLAIM_EXPOSURES = f"""{_chain(*CHAIN_FULL)},
{LEDGER},
{_totals()}
SELECT policy_id, customer_id, policy_type, total_claims, CAST(total_payments + total_endorsements AS DECIMAL(18,2)) AS total_pe,
    {ratio('closed_claims + open_claims + pending_claims', 'total_payments + total_endorsements')} AS loss_ratio
FROM totals ORDER BY total_claims DESC NULLS LAST, policy_id ASC NULLS LAST LIMIT 10"""

STREAM_COLLECT_PAYMENTS = COLLECT_PAYMENTS
STREAM_CURATED_CLAIMS = TRANSFORM_CLAIMS

STREAM_LANDING_INGEST = f"""WITH summary AS ({LANDING_FILE_SUMMARY})
SELECT file_name, loaded_rows, rejected_lines FROM summary"""

STREAM_AUDIT_FINDINGS = """SELECT table_name, table_id, reason, action_taken, min(snapshot_at) AS first_seen FROM (
    SELECT 'trn_policies' AS table_name, policy_id AS table_id, 'expiration_date before effective_date' AS reason,
        'transform data and alert' AS action_taken, snapshot_at FROM policy_snapshots WHERE expiration_date < effective_date
    UNION ALL
    SELECT 'trn_payments', payment_id, 'negative or zero value', 'remove from transform and alert', snapshot_at
    FROM payment_snapshots WHERE payment_amount <= 0)
GROUP BY ALL"""

STREAM_MONTHLY_PAYMENT_TOTALS = """WITH surv AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id, snapshot_at
        ORDER BY policy_id DESC NULLS LAST, payment_date DESC NULLS LAST, payment_amount DESC NULLS LAST) AS rn
        FROM payment_snapshots) WHERE rn = 1),
newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY snapshot_at DESC) AS k
        FROM surv WHERE payment_amount > 0) WHERE k = 1)
SELECT CAST(year(payment_date) * 100 + month(payment_date) AS INTEGER) AS yearmonth,
    CAST(sum(payment_amount) AS DECIMAL(18,2)) AS total_payments, count(*) AS payments
FROM newest WHERE payment_date IS NOT NULL GROUP BY ALL"""

STREAM_LATE_ARRIVALS = """WITH rows AS (
    SELECT 'claims' AS table_name, claim_id AS id, CAST(snapshot_at AS DATE) AS night, claim_date AS business_date
    FROM claim_snapshots WHERE claim_id IS NOT NULL
    UNION ALL
    SELECT 'payments', payment_id, CAST(snapshot_at AS DATE), payment_date FROM payment_snapshots WHERE payment_id IS NOT NULL),
firsts AS (SELECT table_name, id, min(night) AS first_seen FROM rows GROUP BY ALL),
starts AS (SELECT table_name, min(night) AS stream_start FROM rows GROUP BY ALL)
SELECT r.table_name, r.id, f.first_seen, min(r.business_date) AS business_date
FROM rows r JOIN firsts f ON f.table_name = r.table_name AND f.id = r.id AND r.night = f.first_seen
JOIN starts s ON s.table_name = r.table_name
WHERE f.first_seen > s.stream_start AND r.business_date < r.night - INTERVAL 90 DAY
GROUP BY r.table_name, r.id, f.first_seen"""

REFERENCE_SQL.update(
    {
        "curated_customers_as_of": CURATED_CUSTOMERS_AS_OF,
        "append_new_findings": APPEND_NEW_FINDINGS,
        "finding_first_seen": FINDING_FIRST_SEEN,
        "daily_change_summary": DAILY_CHANGE_SUMMARY,
        "snapshot_duplicate_keys": SNAPSHOT_DUPLICATE_KEYS,
        "vanished_records": VANISHED_RECORDS,
        "late_parent_admissions": LATE_PARENT_ADMISSIONS,
        "curated_integrity_check": CURATED_INTEGRITY_CHECK,
        "best_worst_segments": BEST_WORST_SEGMENTS,
        "best_worst_segment_trend": BEST_WORST_SEGMENT_TREND,
        "top_risk_customers": TOP_RISK_CUSTOMERS,
        "largest_claim_exposures": LARGEST_CLAIM_EXPOSURES,
        "stream_collect_payments": STREAM_COLLECT_PAYMENTS,
        "stream_curated_claims": STREAM_CURATED_CLAIMS,
        "stream_landing_ingest": STREAM_LANDING_INGEST,
        "stream_audit_findings": STREAM_AUDIT_FINDINGS,
        "stream_monthly_payment_totals": STREAM_MONTHLY_PAYMENT_TOTALS,
        "stream_late_arrivals": STREAM_LATE_ARRIVALS,
    }
)

# ------------------------------------------------------------------ nightly runs (table sizes)

# Load time of the landing night: its date from the chunk file names, at the 01:00 start.
_LANDING_TS = (
    "(SELECT CAST(max(strptime(regexp_extract(file_name, '_([0-9]{8})_', 1), '%Y%m%d')) + INTERVAL 1 HOUR AS TIMESTAMP) "
    "FROM landing_files WHERE regexp_extract(file_name, '_([0-9]{8})_', 1) <> '')"
)


def _landed(sql: str, with_snapshots: bool) -> str:
    """``sql`` (a WITH query over the snapshot tables) with the landing files added as one more night."""
    body = sql[len("WITH "):]
    for t in _BASE_TABLES:
        body = _re.sub(rf"\b{t}\b", f"{t}_n", body)
    defs = []
    for e in _CSV_ENTITIES:
        cols = ", ".join(e.columns)
        old = f"SELECT {cols}, snapshot_at FROM {e.snapshot_table} UNION ALL " if with_snapshots else ""
        defs.append(f"{e.snapshot_table}_n AS ({old}SELECT {cols}, {_LANDING_TS} AS snapshot_at FROM parsed_{e.name} WHERE reason IS NULL)")
    old = "SELECT doc, snapshot_at FROM endorsement_docs UNION ALL " if with_snapshots else ""
    defs.append(f"endorsement_docs_n AS ({old}SELECT doc, {_LANDING_TS} AS snapshot_at FROM lines_endorsements)")
    return _ALL_PARSED + ",\n" + ",\n".join(defs) + ",\n" + body


def _run_sizes(with_snapshots: bool) -> str:
    parts = []
    for e in _ALL_ENTITIES:
        parts.append((e.raw_table, _load(e)))
    for e in _ALL_ENTITIES:
        parts.append((e.history_table, _landed(f"{_chain(*CHAIN_FULL)} SELECT * FROM hist_{e.name}", with_snapshots)))
        parts.append((e.curated_table, _landed(f"{_chain(*CHAIN_FULL)} SELECT * FROM cur_{e.name}", with_snapshots)))
    parts.append(("cleaned_data", _landed(AUDIT_LOG, with_snapshots)))
    for name, sql in (
        ("loss_ratio_by_policy_type", LOSS_RATIO_BY_POLICY_TYPE),
        ("loss_ratio_by_policy_type_month", LOSS_RATIO_BY_POLICY_TYPE_MONTH),
        ("claims_payments_by_segment_month", CLAIMS_PAYMENTS_BY_SEGMENT_MONTH),
        ("customer_risk", CUSTOMER_RISK),
        ("quarterly_policy_data", QUARTERLY_POLICY_DATA),
    ):
        parts.append((name, _landed(sql, with_snapshots)))
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows" for name, sql in parts)


NIGHTLY_INCREMENTAL_RUN = _run_sizes(with_snapshots=True)
RESUME_AFTER_FAILURE = NIGHTLY_INCREMENTAL_RUN
FULL_REFRESH = _run_sizes(with_snapshots=False)

REFERENCE_SQL.update(
    {
    }
)

# ------------------------------------------------------------------ marts by policy, quarter and segment

_QUARTERS_IN_FORCE = f"""{_M5},
quarters AS (
    SELECT p.policy_id, p.policy_type, p.effective_date, p.expiration_date, p.premium, c.state, c.industry, calq.q,
        CAST(year(calq.q) AS VARCHAR) || 'Q' || CAST(quarter(calq.q) AS VARCHAR) AS yearquarter,
        {_m('x.pay', 'pay')}, {_m('coalesce(x.pay, 0) + coalesce(x.endo, 0)', 'income')},
        {_m('coalesce(x.closed, 0) + coalesce(x.opened, 0) + coalesce(x.pending, 0)', 'ratio_claims')}, {_m('x.allc', 'claims')}
    FROM cur_policies p JOIN cur_customers c ON p.customer_id = c.customer_id
    JOIN calq ON p.effective_date < calq.q + INTERVAL 3 MONTH AND p.expiration_date >= calq.q
    LEFT JOIN qsums x ON x.policy_id = p.policy_id AND x.q = calq.q)"""

# Days are counted one by one, and premium is earned in whole cents.
POLICY_PREMIUM_COVERAGE = f"""{_QUARTERS_IN_FORCE},
days AS (
    SELECT *, CAST(len(list_filter(generate_series(q, q + INTERVAL 3 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY),
        lambda d: d >= effective_date AND d <= expiration_date)) AS INTEGER) AS in_force_days FROM quarters),
earned AS (
    SELECT *, CAST((CAST(premium * 100 AS HUGEINT) * in_force_days * 2 + 365) // 730 * 0.01 AS DECIMAL(18,2)) AS earned_premium FROM days)
SELECT policy_id, yearquarter, policy_type, in_force_days, earned_premium, pay AS total_payments,
    {ratio('pay', 'earned_premium')} AS coverage FROM earned"""

PROFIT_CUBE = f"""{_QUARTERS_IN_FORCE}
SELECT concat_ws(', ', CASE WHEN grouping(yearquarter) = 0 THEN 'yearquarter' END, CASE WHEN grouping(policy_type) = 0 THEN 'policy_type' END,
        CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(industry) = 0 THEN 'industry' END) AS grouped_by,
    yearquarter, policy_type, state, industry, count(DISTINCT policy_id) AS policies,
    {_m('sum(income)', 'payments_endorsements')}, {_m('sum(claims)', 'claims')}, {_m('sum(income - claims)', 'net_income')},
    {ratio('sum(ratio_claims)', 'sum(income)')} AS loss_ratio
FROM quarters GROUP BY CUBE (yearquarter, policy_type, state, industry) HAVING count(*) > 0"""

_BOTH = [("payments", "type_total_payments"), ("endorsements", "type_total_endorsements"), ("claims", "type_claims")]
_CHANGED = " OR ".join(
    f"coalesce(b.{c}, 0) <> coalesce(a.{c}, 0)"
    for c in ("type_total_payments", "type_total_endorsements", "closed_claims", "open_claims", "pending_claims", "type_claims")
)
RESTATED_MONTHS = f"""SELECT coalesce(b.yearmonth, a.yearmonth) AS yearmonth,
    CASE WHEN b.yearmonth IS NULL THEN a.policy_type ELSE b.policy_type END AS policy_type,
    {', '.join(_m(f'{side}.{c}', f'{name}_{when}') for name, c in _BOTH for side, when in (('b', 'before'), ('a', 'after')))},
    b.loss_ratio AS loss_ratio_before, a.loss_ratio AS loss_ratio_after
FROM ({LOSS_RATIO_BY_POLICY_TYPE_MONTH}) b FULL JOIN ({_landed(LOSS_RATIO_BY_POLICY_TYPE_MONTH, with_snapshots=True)}) a
    ON a.yearmonth = b.yearmonth AND a.policy_type IS NOT DISTINCT FROM b.policy_type
WHERE {_CHANGED} OR a.loss_ratio IS DISTINCT FROM b.loss_ratio"""

REFERENCE_SQL.update(
    {"policy_premium_coverage": POLICY_PREMIUM_COVERAGE, "profit_cube": PROFIT_CUBE}
)

CLAIMS_COVERED_ELSEWHERE = f"""{_chain(CUSTOMERS, POLICIES, CLAIMS)},
outside AS (
    SELECT c.*, p.customer_id, p.policy_type, row_number() OVER () AS row FROM cur_claims c JOIN cur_policies p ON c.policy_id = p.policy_id
    WHERE c.claim_date < p.effective_date AND p.expiration_date IS NOT NULL OR c.claim_date > p.expiration_date AND p.effective_date IS NOT NULL)
SELECT any_value(o.claim_id) AS claim_id, any_value(o.policy_id) AS policy_id, any_value(o.claim_date) AS claim_date,
    any_value(o.claim_amount) AS claim_amount, count(q.policy_id) AS covering_policies,
    CASE WHEN count(q.policy_id) = 1 THEN max(q.policy_id) END AS covering_policy_id
FROM outside o LEFT JOIN cur_policies q ON q.policy_id <> o.policy_id AND q.customer_id = o.customer_id AND q.policy_type = o.policy_type
    AND o.claim_date BETWEEN q.effective_date AND q.expiration_date
GROUP BY o.row"""

REFERENCE_SQL["claims_covered_elsewhere"] = CLAIMS_COVERED_ELSEWHERE

# ------------------------------------------------------------------ treatments of bad data

_SIGNED = """CASE WHEN endorsement_type = 'Coverage Increase' THEN abs(endorsement_amount)
        WHEN endorsement_type IN ('Coverage Decrease', 'Cancellation') THEN -abs(endorsement_amount) ELSE endorsement_amount END"""
# What each treatment replaces in the query for the loss ratio by policy type.
_TREATED = {
    "as built": {},
    "endorsement signs": {"endorsement_date, 0, endorsement_amount,": f"endorsement_date, 0, {_SIGNED},"},
    "payment signs": {
        "FROM hist_payments h": "FROM (SELECT * REPLACE (abs(payment_amount) AS payment_amount) FROM hist_payments) h",
    },
    "dummy policies": {
        "JOIN avail_policies a ON h.policy_id = a.id": "JOIN (SELECT DATE '0001-01-01' AS from_night) a ON h.policy_id IS NOT NULL",
        "FROM cur_policies p LEFT JOIN": """FROM (SELECT policy_id, premium, customer_id, policy_type FROM cur_policies UNION ALL
        SELECT DISTINCT policy_id, NULL, NULL, 'dummy' FROM ledger l
        WHERE NOT EXISTS (SELECT 1 FROM cur_policies k WHERE k.policy_id = l.policy_id)) p LEFT JOIN""",
    },
    "no inverted terms": {
        "FROM hist_policies h": "FROM (SELECT * FROM hist_policies WHERE (expiration_date < effective_date) IS NOT TRUE) h",
    },
}


def _treated(changes: dict[str, str]) -> str:
    sql = LOSS_RATIO_BY_POLICY_TYPE
    for old, new in changes.items():
        sql = sql.replace(old, new)
    return sql


LOSS_RATIO_BY_TREATMENT = f"""WITH treated AS ({' UNION ALL '.join(
    f"SELECT '{name}' AS treatment, * FROM ({_treated(changes)})" for name, changes in _TREATED.items())})
SELECT t.treatment, t.policy_type, t.type_payments_endorsements, t.type_claims, t.loss_ratio,
    CAST(t.loss_ratio - b.loss_ratio AS DECIMAL(20,8)) AS ratio_change
FROM treated t LEFT JOIN treated b ON b.treatment = 'as built' AND b.policy_type IS NOT DISTINCT FROM t.policy_type"""

REFERENCE_SQL["loss_ratio_by_treatment"] = LOSS_RATIO_BY_TREATMENT
