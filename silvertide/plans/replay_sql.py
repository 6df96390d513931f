"""Reference SQL (DuckDB dialect) for the replay jobs whose result plain SQL
can state. Views carry the landed table names. The tests run each statement
over the same tables and compare it with the Spark job.
"""

from __future__ import annotations

from silvertide import specs

# Whole-value ISO text date, optional time and fraction (group 1), optional offset.
ISO_TEXT_DATE = r"^(\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}:?\d{2})?$"


def parse_date(col: str) -> str:
    """SQL text turning a landed text date into a zone-less timestamp."""
    return f"try_cast(nullif(regexp_extract({col}, '{ISO_TEXT_DATE}', 1), '') AS TIMESTAMP)"


def _cols(spec) -> list[str]:
    return spec.business_columns


def _typed(spec, alias: str = "") -> str:
    pre = f"{alias}." if alias else ""
    return ", ".join(f"{parse_date(pre + c)} AS {c}" if c in spec.casts else f"{pre}{c}" for c in _cols(spec))


def _tie_order(spec) -> str:
    rest = [c for c in spec.schema.fieldNames() if c not in spec.keys and c not in (
        "_FIVETRAN_SYNCED", "LAST_MODIFIED_DATE")]
    lmd = spec.schema["LAST_MODIFIED_DATE"].dataType.simpleString()
    tie = parse_date("LAST_MODIFIED_DATE") if lmd == "string" else "LAST_MODIFIED_DATE"
    parts = ["_FIVETRAN_SYNCED DESC", f"{tie} DESC NULLS LAST"]
    parts += [f"{c} DESC NULLS LAST" for c in rest] + ["LAST_MODIFIED_DATE DESC NULLS LAST"]
    return ", ".join(parts)


def _latest(spec, where: str) -> str:
    keys = ", ".join(spec.keys)
    return (f"SELECT * FROM {spec.name} WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {_tie_order(spec)}) = 1")


LIVE = "(_FIVETRAN_DELETED IS NULL OR NOT _FIVETRAN_DELETED)"
KEPT_STATUS = "(ORDER_STATUS IS NOT NULL AND ORDER_STATUS NOT IN ('Cancelled', 'Returned'))"
MID_MONTH = "TIMESTAMPTZ '2024-06-15 00:00:00+00'"
MONTH_END = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

ORDER_LINE_KEYS = "SELECT LINE_ID, ORDER_ID, _FIVETRAN_SYNCED, _FIVETRAN_DELETED FROM order_lines"

INTERACTIONS_AFTER_MARK = f"SELECT * FROM interactions WHERE _FIVETRAN_SYNCED > {MID_MONTH}"

INTERACTIONS_INCREMENTAL_SLICE = (
    "SELECT * FROM interactions WHERE _FIVETRAN_SYNCED > TIMESTAMPTZ '2024-06-20 12:00:00+00' "
    "OR _FIVETRAN_SYNCED >= TIMESTAMPTZ '2024-06-19 00:00:00+00'")

LIVE_ORDER_LINES = f"SELECT * FROM order_lines WHERE {LIVE}"

ORDERS_WITHOUT_EXCLUDED_STATUS = f"SELECT * FROM order_headers WHERE {KEPT_STATUS}"

ORDERS_IN_DEV_WINDOW = (
    f"SELECT * FROM order_headers WHERE {parse_date('ORDER_DATE')} >= TIMESTAMP '2024-04-02 00:00:00'")

ORDER_HEADER_TIMESTAMPS = (
    "SELECT ORDER_ID, _FIVETRAN_SYNCED, "
    + ", ".join(f"{parse_date(c)} AS {c}" for c in specs.ORDER_HEADERS.casts)
    + " FROM order_headers")

CUSTOMER_EMAIL_FLAGS = (
    "SELECT CUSTOMER_ID, _FIVETRAN_SYNCED, EMAIL, "
    "coalesce(regexp_full_match(EMAIL, '[a-zA-Z0-9._%+''-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}'), false) "
    "AS is_valid_email FROM customers")

CITY_TIERS_WITH_AUDIT = (
    "SELECT CITY, STATE, TIER, REGION, IS_METRO, CREATED_DATE, LAST_MODIFIED_DATE, "
    "_FIVETRAN_SYNCED AS _bronze_sync_timestamp, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS _silver_load_timestamp, "
    "'run-1' AS _dbt_run_id, _FIVETRAN_DELETED AS _is_deleted FROM city_tiers")

LATEST_PRODUCT_PER_ITEM = _latest(specs.PRODUCTS, "true")

ORDERS_WITHOUT_CUSTOMER = "SELECT ORDER_ID, _FIVETRAN_SYNCED FROM order_headers WHERE CUSTOMER_ID IS NULL"

REPEATED_CITY_STATE_PAIRS = "SELECT CITY, STATE, count(*) AS n FROM city_tiers GROUP BY CITY, STATE HAVING count(*) > 1"

UNKNOWN_CITY_TIERS = (
    "SELECT TIER, count(*) AS n FROM city_tiers WHERE TIER IS NOT NULL AND TIER NOT IN (1, 2, 3) GROUP BY TIER")

SURVEY_SCORES_OUT_OF_RANGE = (
    "SELECT SURVEY_ID, _FIVETRAN_SYNCED, 'NPS_SCORE' AS column_name, NPS_SCORE AS value FROM surveys "
    "WHERE NPS_SCORE NOT BETWEEN 0 AND 10 "
    "UNION ALL SELECT SURVEY_ID, _FIVETRAN_SYNCED, 'CSAT_SCORE', CSAT_SCORE FROM surveys "
    "WHERE CSAT_SCORE NOT BETWEEN 1 AND 5")

EMAIL_TEST_SQL = "regexp_full_match(EMAIL, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')"

MALFORMED_CUSTOMER_EMAILS = f"SELECT EMAIL FROM customers WHERE EMAIL IS NOT NULL AND NOT {EMAIL_TEST_SQL}"

NON_POSITIVE_ORDER_TOTALS = "SELECT TOTAL_AMOUNT FROM order_headers WHERE TOTAL_AMOUNT <= 0"

_LANDED = [(s.name, "_EXTRACTED_AT" if s is specs.CAMPAIGN_EXTRACTS else "_FIVETRAN_SYNCED", s.system)
           for s in specs.LANDED_SPECS]

LANDED_TABLE_SUMMARY = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, max({c}) AS last_synced FROM {n}" for n, c, _ in _LANDED)


def _freshness(name: str, col: str, system: str) -> str:
    warn, err = (26 * 3600, 48 * 3600) if system == "marketing" else (3600, 4 * 3600)
    age = f"(epoch_us({MONTH_END}) - epoch_us(max({col})))"
    return (f"SELECT '{name}' AS table_name, max({col}) AS max_synced, "
            f"CAST(floor({age} / 1000000) AS BIGINT) AS age_seconds, "
            f"CASE WHEN max({col}) IS NULL THEN 'error' WHEN {age} > {err * 1000000} THEN 'error' "
            f"WHEN {age} > {warn * 1000000} THEN 'warn' ELSE 'pass' END AS status FROM {name}")


LANDED_TABLE_FRESHNESS = " UNION ALL ".join(_freshness(*t) for t in _LANDED)

_ROLES = "(VALUES ('ANALYST_ROLE'), ('COMPLIANCE_ROLE'), ('ADMIN_ROLE')) AS r(role)"

CUSTOMER_STRINGS_MASKED_BY_ROLE = (
    "SELECT role, CUSTOMER_ID, _FIVETRAN_SYNCED, "
    + ", ".join(f"CASE WHEN role IN ('COMPLIANCE_ROLE', 'ADMIN_ROLE') THEN {c} ELSE '***MASKED***' END AS {c}"
                for c in ("EMAIL", "PHONE", "FIRST_NAME", "LAST_NAME"))
    + f" FROM customers, {_ROLES}")

CUSTOMER_BIRTH_DATES_MASKED_BY_ROLE = (
    "SELECT role, CUSTOMER_ID, _FIVETRAN_SYNCED, CASE WHEN role IN ('COMPLIANCE_ROLE', 'ADMIN_ROLE') "
    "THEN DATE_OF_BIRTH ELSE CAST(date_trunc('year', DATE_OF_BIRTH) AS DATE) END AS DATE_OF_BIRTH "
    f"FROM customers, {_ROLES}")

TAGGED_COLUMN_COUNTS = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, '{t}' AS pii_type, count({c}) AS non_null_count "
    f"FROM {s.name}" for s in (specs.ADDRESSES, specs.CUSTOMERS) for c, t in s.pii.items())


def _first_run_rows(spec, cutoff: str) -> str:
    where = f"_FIVETRAN_SYNCED <= {cutoff} AND {LIVE}"
    if spec.status_col:
        where += f" AND {KEPT_STATUS}"
    return _latest(spec, where)


STAGING_HIGH_WATER_MARKS = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, coalesce(max(_FIVETRAN_SYNCED), TIMESTAMPTZ '2000-01-01 00:00:00+00') "
    f"AS high_water_mark FROM ({_first_run_rows(specs.spec(n), MID_MONTH)})"
    for n in ("order_headers", "order_lines", "products", "categories", "city_tiers",
              "registration_sources", "incidents", "interactions", "surveys"))

_OH_CHANGE_COLS = [c for c in specs.ORDER_HEADERS.business_columns if c != "ORDER_ID"]

ORDER_HEADER_CHANGED_COLUMNS = (
    f"WITH b AS ({_latest(specs.ORDER_HEADERS, f'_FIVETRAN_SYNCED <= {MID_MONTH}')}), "
    f"a AS ({_latest(specs.ORDER_HEADERS, 'true')}) "
    + " UNION ALL ".join(
        f"SELECT b.ORDER_ID, '{c}' AS column_name FROM b JOIN a ON a.ORDER_ID = b.ORDER_ID "
        f"WHERE b.{c} IS DISTINCT FROM a.{c}" for c in _OH_CHANGE_COLS))

_CUSTOMER_COLS = ", ".join(specs.CUSTOMERS.schema.fieldNames())

CURRENT_CUSTOMERS = (
    f"SELECT {_CUSTOMER_COLS}, _FIVETRAN_SYNCED AS dbt_valid_from, false AS dbt_is_deleted "
    f"FROM ({_latest(specs.CUSTOMERS, f'_FIVETRAN_SYNCED < {MONTH_END}')})")

CURRENT_CUSTOMERS_WITH_MALFORMED_EMAIL = (
    f"SELECT CUSTOMER_ID, EMAIL FROM ({CURRENT_CUSTOMERS}) WHERE EMAIL IS NOT NULL AND NOT {EMAIL_TEST_SQL}")

LINES_WITHOUT_LIVE_ORDER = (
    f"WITH l AS ({_latest(specs.ORDER_LINES, 'true')}), h AS ({_latest(specs.ORDER_HEADERS, 'true')}) "
    f"SELECT LINE_ID, ORDER_ID FROM l WHERE {LIVE} AND ORDER_ID IS NOT NULL "
    f"AND ORDER_ID NOT IN (SELECT ORDER_ID FROM h WHERE {LIVE})")

ORDERS_WITHOUT_LIVE_CUSTOMER = (
    f"WITH h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}), "
    f"c AS ({_latest(specs.CUSTOMERS, f'_FIVETRAN_SYNCED < {MONTH_END}')}) "
    f"SELECT ORDER_ID, CUSTOMER_ID FROM h WHERE CUSTOMER_ID IS NOT NULL "
    f"AND CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM c WHERE {LIVE})")

SILVER_LINES_WITHOUT_SILVER_ORDER = (
    f"WITH l AS ({_first_run_rows(specs.ORDER_LINES, MONTH_END)}), "
    f"h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}) "
    "SELECT ORDER_ID FROM l WHERE ORDER_ID IS NOT NULL AND ORDER_ID NOT IN (SELECT ORDER_ID FROM h)")

SILVER_ORDERS_WITHOUT_CURRENT_CUSTOMER = (
    f"WITH h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}) "
    "SELECT ORDER_ID, CUSTOMER_ID FROM h WHERE CUSTOMER_ID IS NOT NULL AND CUSTOMER_ID NOT IN "
    f"(SELECT CUSTOMER_ID FROM customers WHERE _FIVETRAN_SYNCED < {MONTH_END})")

DEV_ORDER_HEADERS = (
    f"SELECT {_typed(specs.ORDER_HEADERS)}, _FIVETRAN_SYNCED AS _bronze_sync_timestamp, "
    f"{MID_MONTH} AS _silver_load_timestamp, 'run-1' AS _dbt_run_id, _FIVETRAN_DELETED AS _is_deleted "
    f"FROM ({_latest(specs.ORDER_HEADERS, f'_FIVETRAN_SYNCED <= {MID_MONTH} AND {LIVE} AND {KEPT_STATUS} AND ' + parse_date('ORDER_DATE') + ' >= TIMESTAMP ' + chr(39) + '2024-03-17 00:00:00' + chr(39))})")


def _merged_at_mid_month(spec) -> str:
    keys = list(spec.keys)
    match = " AND ".join(f"t.{k} = d.{k}" for k in keys)
    return (f"WITH t AS ({_latest(spec, f'_FIVETRAN_SYNCED <= {MID_MONTH}')}), "
            f"d AS ({_latest(spec, f'_FIVETRAN_SYNCED > {MID_MONTH}')}) "
            f"SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM d WHERE {match}) "
            "UNION ALL SELECT * FROM d")


PRODUCTS_MERGED_AT_MID_MONTH = _merged_at_mid_month(specs.PRODUCTS)
CITY_TIERS_MERGED_AT_MID_MONTH = _merged_at_mid_month(specs.CITY_TIERS)


LOOKBACK_START = "TIMESTAMPTZ '2024-06-28 00:00:00+00'"


def _kept(spec) -> str:
    return f"{LIVE} AND {KEPT_STATUS}" if spec.status_col else LIVE


def _audited(spec, alias: str, load: str, run_id: str) -> str:
    return (f"{_typed(spec, alias)}, {alias}._FIVETRAN_SYNCED AS _bronze_sync_timestamp, {load} AS "
            f"_silver_load_timestamp, '{run_id}' AS _dbt_run_id, {alias}._FIVETRAN_DELETED AS _is_deleted")


def _two_run_merge(spec) -> str:
    """Staging table after a mid-month first run and a month-end merge
    (bounded to recently synced target rows when the model says so)."""
    match = " AND ".join(f"r1.{k} = r2.{k}" for k in spec.keys)
    recent = f"r1._FIVETRAN_SYNCED >= {LOOKBACK_START}" if spec.bounded_merge else "true"
    run1 = _latest(spec, f"_FIVETRAN_SYNCED <= {MID_MONTH} AND {_kept(spec)}")
    run2 = _latest(spec, f"(_FIVETRAN_SYNCED > (SELECT max(_FIVETRAN_SYNCED) FROM r1) OR _FIVETRAN_SYNCED >= "
                         f"{LOOKBACK_START}) AND _FIVETRAN_SYNCED <= {MONTH_END} AND {_kept(spec)}")
    return (f"WITH r1 AS ({run1}), r2 AS ({run2}) "
            f"SELECT {_audited(spec, 'r1', MID_MONTH, 'run-1')} FROM r1 "
            f"WHERE NOT ({recent} AND EXISTS (SELECT 1 FROM r2 WHERE {match})) "
            f"UNION ALL SELECT {_audited(spec, 'r2', 'coalesce(m.load, ' + MONTH_END + ')', 'run-2')} FROM r2 "
            f"LEFT JOIN (SELECT r2.*, {MID_MONTH} AS load FROM r2 WHERE EXISTS (SELECT 1 FROM r1 WHERE {match} "
            f"AND {recent})) m ON " + " AND ".join(f"m.{k} = r2.{k}" for k in spec.keys))


def _corrected_two_runs(spec) -> str:
    """Corrected mode: latest row per key first, excluded keys deleted, key-only merge."""
    match = " AND ".join(f"r1.{k} = r2.{k}" for k in spec.keys)
    excluded = f"NOT ({_kept(spec)})"
    run1 = f"SELECT * FROM ({_latest(spec, f'_FIVETRAN_SYNCED <= {MID_MONTH}')}) WHERE NOT {excluded}"
    slice2 = _latest(spec, f"(_FIVETRAN_SYNCED > (SELECT max(_FIVETRAN_SYNCED) FROM r1) OR _FIVETRAN_SYNCED >= "
                           f"{LOOKBACK_START}) AND _FIVETRAN_SYNCED <= {MONTH_END}")
    return (f"WITH r1 AS ({run1}), s2 AS ({slice2}), r2 AS (SELECT * FROM s2 WHERE NOT {excluded}) "
            f"SELECT {_audited(spec, 'r1', MID_MONTH, 'run-1')} FROM r1 "
            f"WHERE NOT EXISTS (SELECT 1 FROM s2 r2 WHERE {match}) "
            f"UNION ALL SELECT {_audited(spec, 'r2', f'CASE WHEN EXISTS (SELECT 1 FROM r1 WHERE {match}) THEN {MID_MONTH} ELSE {MONTH_END} END', 'run-2')} "
            f"FROM r2")


SILVER_ORDER_HEADERS_TWO_RUNS = _two_run_merge(specs.ORDER_HEADERS)
SILVER_ORDER_LINES_TWO_RUNS = _two_run_merge(specs.ORDER_LINES)
SILVER_PRODUCTS_TWO_RUNS = _two_run_merge(specs.PRODUCTS)
SILVER_CATEGORIES_TWO_RUNS = _two_run_merge(specs.CATEGORIES)
SILVER_CITY_TIERS_TWO_RUNS = _two_run_merge(specs.CITY_TIERS)
SILVER_REGISTRATION_SOURCES_TWO_RUNS = _two_run_merge(specs.REGISTRATION_SOURCES)
SILVER_INCIDENTS_TWO_RUNS = _two_run_merge(specs.INCIDENTS)
SILVER_INTERACTIONS_TWO_RUNS = _two_run_merge(specs.INTERACTIONS)
SILVER_SURVEYS_TWO_RUNS = _two_run_merge(specs.SURVEYS)
SILVER_ORDER_HEADERS_CORRECTED = _corrected_two_runs(specs.ORDER_HEADERS)

REPEATED_SILVER_ORDER_IDS = (
    f"SELECT ORDER_ID, count(*) AS n FROM ({SILVER_ORDER_HEADERS_TWO_RUNS}) WHERE ORDER_ID IS NOT NULL "
    "GROUP BY ORDER_ID HAVING count(*) > 1")

INTERACTION_MERGE_AUDIT = (
    "SELECT INTERACTION_ID, _bronze_sync_timestamp, _silver_load_timestamp, _dbt_run_id "
    f"FROM ({SILVER_INTERACTIONS_TWO_RUNS})")

REGISTRATION_MERGE_AUDIT = (
    "SELECT REGISTRATION_SOURCE_ID, _bronze_sync_timestamp, _silver_load_timestamp, _dbt_run_id "
    f"FROM ({SILVER_REGISTRATION_SOURCES_TWO_RUNS})")

SILVER_ORDER_RULE_FAILURES = (
    f"WITH h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}) "
    "SELECT ORDER_ID, 'TOTAL_AMOUNT > 0' AS rule FROM h WHERE TOTAL_AMOUNT <= 0 "
    f"UNION ALL SELECT ORDER_ID, 'ORDER_DATE <= date of as_of' FROM h "
    f"WHERE {parse_date('ORDER_DATE')} > TIMESTAMP '2024-07-01 00:00:00'")

CUSTOMER_LIFETIME_VALUE = (
    f"WITH h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}), "
    f"o AS (SELECT CUSTOMER_ID, count(*) AS n, sum(TOTAL_AMOUNT) AS revenue, min({parse_date('ORDER_DATE')}) AS f, "
    f"max({parse_date('ORDER_DATE')}) AS l FROM h WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID), "
    f"c AS ({_latest(specs.CUSTOMERS, f'_FIVETRAN_SYNCED < {MONTH_END}')}) "
    "SELECT c.CUSTOMER_ID, c.CUSTOMER_TYPE, coalesce(o.n, 0) AS orders, coalesce(o.revenue, 0) AS revenue, "
    "o.f AS first_order_date, o.l AS last_order_date FROM c LEFT JOIN o ON o.CUSTOMER_ID = c.CUSTOMER_ID")

NPS_BY_MONTH = (
    f"WITH s AS ({_first_run_rows(specs.SURVEYS, MONTH_END)}), "
    f"v AS (SELECT NPS_SCORE, CAST(date_trunc('month', {parse_date('RESPONSE_DATE')}) AS DATE) AS month FROM s "
    f"WHERE NPS_SCORE BETWEEN 0 AND 10 AND {parse_date('RESPONSE_DATE')} IS NOT NULL) "
    "SELECT month, count(*) AS responses, count(*) FILTER (WHERE NPS_SCORE >= 9) AS promoters, "
    "count(*) FILTER (WHERE NPS_SCORE <= 6) AS detractors, "
    "CAST(count(*) FILTER (WHERE NPS_SCORE >= 9) - count(*) FILTER (WHERE NPS_SCORE <= 6) AS DOUBLE) * 100.0 "
    "/ CAST(count(*) AS DOUBLE) AS nps FROM v GROUP BY month")

_ORDER_MONTH = f"CAST(date_trunc('month', {parse_date('ORDER_DATE')}) AS DATE)"

COHORT_RETENTION = (
    f"WITH h AS ({_first_run_rows(specs.ORDER_HEADERS, MONTH_END)}), "
    f"m AS (SELECT DISTINCT CUSTOMER_ID, {_ORDER_MONTH} AS month FROM h "
    f"WHERE CUSTOMER_ID IS NOT NULL AND {parse_date('ORDER_DATE')} IS NOT NULL), "
    "f AS (SELECT CUSTOMER_ID, min(month) AS cohort_month FROM m GROUP BY CUSTOMER_ID), "
    "s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month), "
    "c AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since_first, "
    "count(*) AS customers FROM m JOIN f ON f.CUSTOMER_ID = m.CUSTOMER_ID GROUP BY 1, 2) "
    "SELECT c.cohort_month, c.months_since_first, c.customers, s.cohort_size, "
    "CAST(c.customers AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention "
    "FROM c JOIN s ON s.cohort_month = c.cohort_month")

REVENUE_BY_CATEGORY = (
    f"WITH l AS ({_first_run_rows(specs.ORDER_LINES, MONTH_END)}), "
    f"p AS ({_first_run_rows(specs.PRODUCTS, MONTH_END)}), "
    f"c AS ({_first_run_rows(specs.CATEGORIES, MONTH_END)}) "
    f"SELECT CAST(date_trunc('month', {parse_date('l.CREATED_DATE')}) AS DATE) AS month, "
    "c.PARENT_CATEGORY_ID, pc.CATEGORY_NAME AS PARENT_CATEGORY_NAME, p.CATEGORY_ID, c.CATEGORY_NAME, "
    "sum(l.LINE_AMOUNT) AS revenue, "
    "sum(l.QUANTITY) AS quantity, count(*) AS lines FROM l "
    "LEFT JOIN p ON p.INVENTORY_ITEM_ID = l.PRODUCT_ID LEFT JOIN c ON c.CATEGORY_ID = p.CATEGORY_ID "
    "LEFT JOIN c pc ON pc.CATEGORY_ID = c.PARENT_CATEGORY_ID GROUP BY 1, 2, 3, 4, 5")
