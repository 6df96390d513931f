"""Reference SQL (DuckDB dialect) for the Gold tables built from landed rows.
Views carry the landed table names; the tests compare each statement with its job."""

from __future__ import annotations

from silvertide import specs
from silvertide.plans import replay_sql
from silvertide.plans.replay_sql import KEPT_STATUS, LIVE, _latest, parse_date

_ORDERS = f"SELECT * FROM ({_latest(specs.ORDER_HEADERS, 'true')}) WHERE {LIVE} AND {KEPT_STATUS}"


def _live(spec: specs.TableSpec) -> str:
    return f"SELECT * FROM ({_latest(spec, 'true')}) WHERE {LIVE}"


CUSTOMER_PROFILES = f"""
WITH o AS ({_ORDERS}), r AS ({_live(specs.REGISTRATION_SOURCES)}), i AS ({_live(specs.INCIDENTS)}),
n AS ({_live(specs.INTERACTIONS)}), s AS ({_live(specs.SURVEYS)}),
signup AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID
  ORDER BY {parse_date('REGISTRATION_DATE')} NULLS LAST, REGISTRATION_SOURCE_ID) = 1),
score AS (SELECT * FROM s WHERE NPS_SCORE BETWEEN 0 AND 10 AND {parse_date('RESPONSE_DATE')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY {parse_date('RESPONSE_DATE')} DESC, SURVEY_ID DESC) = 1)
SELECT c.CUSTOMER_ID, c.CUSTOMER_TYPE, c.STATUS,
  (SELECT count(*) FROM o WHERE o.CUSTOMER_ID = c.CUSTOMER_ID) AS order_count,
  (SELECT coalesce(sum(TOTAL_AMOUNT), 0) FROM o WHERE o.CUSTOMER_ID = c.CUSTOMER_ID)::DECIMAL(28,2) AS order_value,
  (SELECT max({parse_date('ORDER_DATE')}) FROM o WHERE o.CUSTOMER_ID = c.CUSTOMER_ID) AS last_order_date,
  signup.CHANNEL AS signup_channel, signup.CAMPAIGN_ID AS signup_campaign_id,
  (SELECT count(*) FROM i WHERE i.CUSTOMER_ID = c.CUSTOMER_ID) AS incident_count,
  (SELECT count(*) FROM n WHERE n.CUSTOMER_ID = c.CUSTOMER_ID) AS interaction_count, score.NPS_SCORE AS last_nps_score
FROM ({_live(specs.CUSTOMERS)}) c LEFT JOIN signup USING (CUSTOMER_ID) LEFT JOIN score USING (CUSTOMER_ID)"""

RFM_SCORES = f"""
WITH c AS (SELECT CUSTOMER_ID, date_diff('day', max({parse_date('ORDER_DATE')})::DATE, DATE '2024-07-01') AS recency_days,
  count(*) AS frequency, coalesce(sum(TOTAL_AMOUNT), 0)::DECIMAL(28,2) AS monetary FROM ({_ORDERS})
  WHERE CUSTOMER_ID IS NOT NULL AND {parse_date('ORDER_DATE')} < TIMESTAMP '2024-07-01' GROUP BY CUSTOMER_ID)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
  1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
  1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score FROM c"""

ADDRESS_TIERS = f"""
WITH t AS (SELECT * FROM ({_live(specs.CITY_TIERS)}) QUALIFY row_number() OVER (
  PARTITION BY lower(trim(CITY, ' ')), lower(trim(STATE, ' '))
  ORDER BY _FIVETRAN_SYNCED DESC, TIER NULLS LAST, REGION NULLS LAST, IS_METRO NULLS LAST) = 1)
SELECT a.ADDRESS_ID, a.CUSTOMER_ID, a.CITY, a.STATE, a._FIVETRAN_DELETED, t.TIER, t.REGION, t.IS_METRO
FROM ({_latest(specs.ADDRESSES, 'true')}) a LEFT JOIN t
  ON lower(trim(a.CITY, ' ')) = lower(trim(t.CITY, ' ')) AND lower(trim(a.STATE, ' ')) = lower(trim(t.STATE, ' '))"""

PROFIT_PER_BRAND = f"""
WITH p AS ({_latest(specs.PRODUCTS, 'true')}), b AS ({_latest(specs.BRANDS, 'true')}),
l AS (SELECT * FROM ({_live(specs.ORDER_LINES)}) WHERE ORDER_ID IN (SELECT ORDER_ID FROM ({_ORDERS}))),
s AS (SELECT p.BRAND_ID, count(*) AS line_count, coalesce(sum(QUANTITY), 0)::BIGINT AS quantity,
  (coalesce(sum(LINE_AMOUNT), 0) - coalesce(sum(TAX_AMOUNT), 0))::DECIMAL(38,2) AS net_sales,
  coalesce(sum(QUANTITY * COST), 0)::DECIMAL(38,2) AS cost
  FROM l LEFT JOIN p ON l.PRODUCT_ID = p.INVENTORY_ITEM_ID GROUP BY 1)
SELECT s.BRAND_ID, BRAND_NAME, BRAND_TIER, line_count, quantity, net_sales, cost, net_sales - cost AS margin
FROM s LEFT JOIN b ON s.BRAND_ID = b.BRAND_ID"""

PUNCTUALITY = f"""
WITH l AS (SELECT WAREHOUSE_ID, {parse_date('PROMISED_DATE')}::DATE AS p, {parse_date('DELIVERED_DATE')}::DATE AS d
  FROM ({_live(specs.ORDER_LINES)}) WHERE LINE_STATUS IS DISTINCT FROM 'Cancelled')
SELECT WAREHOUSE_ID, date_trunc('month', p)::DATE AS promised_month, count(*) AS promised_lines,
  count(*) FILTER (WHERE d <= p) AS on_time_lines, count(*) FILTER (WHERE d > p) AS late_lines,
  count(*) FILTER (WHERE d IS NULL) AS undelivered_lines,
  count(*) FILTER (WHERE d <= p) / nullif(count(d), 0)::DOUBLE AS on_time_rate,
  avg(d - p) FILTER (WHERE d > p) AS avg_days_late
FROM l WHERE p IS NOT NULL GROUP BY 1, 2"""

_HIDDEN = "'***MASKED***'"
CONTACTS_BY_ROLE = f"""
SELECT 'COMPLIANCE_ROLE' AS reader_role, ADDRESS_ID, CUSTOMER_ID, EMAIL, FIRST_NAME, LAST_NAME, c.PHONE AS customer_phone,
  DATE_OF_BIRTH, STREET_LINE_1, STREET_LINE_2, LANDMARK, PINCODE, a.PHONE AS address_phone, CITY, STATE
FROM ({_live(specs.ADDRESSES)}) a JOIN ({_live(specs.CUSTOMERS)}) c USING (CUSTOMER_ID)
UNION ALL SELECT 'ANALYST_ROLE', ADDRESS_ID, CUSTOMER_ID, {', '.join([_HIDDEN] * 4)}, date_trunc('year', DATE_OF_BIRTH)::DATE,
  {', '.join([_HIDDEN] * 5)}, CITY, STATE
FROM ({_live(specs.ADDRESSES)}) a JOIN ({_live(specs.CUSTOMERS)}) c USING (CUSTOMER_ID)"""

_SNAPSHOT_DAYS = "SELECT unnest(range(TIMESTAMPTZ '2024-06-02 00:00:00+00', TIMESTAMPTZ '2024-07-01 00:00:01+00', INTERVAL 1 DAY)) AS run"


def _versions(spec: specs.TableSpec) -> str:
    """Versions that daily snapshot runs saw: per run the latest row landed before it."""
    key = spec.keys[0]
    return (f"SELECT *, lead(_FIVETRAN_SYNCED) OVER (PARTITION BY {key} ORDER BY _FIVETRAN_SYNCED) AS until FROM ("
            f"SELECT DISTINCT t.* FROM ({_SNAPSHOT_DAYS}) JOIN {spec.name} t ON t._FIVETRAN_SYNCED < run "
            f"QUALIFY row_number() OVER (PARTITION BY run, {key} ORDER BY t._FIVETRAN_SYNCED DESC) = 1)")


ORDER_PROFILES = f"""
WITH o AS (SELECT *, {parse_date('ORDER_DATE')} AS placed FROM ({_ORDERS})),
c AS ({_versions(specs.CUSTOMERS)}), a AS ({_versions(specs.ADDRESSES)})
SELECT o.ORDER_ID, o.CUSTOMER_ID, o.SHIPPING_ADDRESS_ID, o.placed AS ORDER_DATE, o.TOTAL_AMOUNT,
  c.CUSTOMER_TYPE AS customer_type, c.STATUS AS customer_status, a.CITY AS ship_city, a.STATE AS ship_state
FROM o LEFT JOIN c ON o.CUSTOMER_ID = c.CUSTOMER_ID AND c._FIVETRAN_SYNCED <= o.placed::TIMESTAMPTZ
  AND (c.until IS NULL OR o.placed::TIMESTAMPTZ < c.until)
LEFT JOIN a ON o.SHIPPING_ADDRESS_ID = a.ADDRESS_ID AND a._FIVETRAN_SYNCED <= o.placed::TIMESTAMPTZ
  AND (a.until IS NULL OR o.placed::TIMESTAMPTZ < a.until)"""

CAMPAIGN_PAYBACK = f"""
WITH signup AS (SELECT CUSTOMER_ID, CAMPAIGN_ID, {parse_date('REGISTRATION_DATE')} AS since FROM ({_live(specs.REGISTRATION_SOURCES)})
  QUALIFY row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY since NULLS LAST, REGISTRATION_SOURCE_ID) = 1),
spent AS (SELECT CAMPAIGN_ID, TOTAL_SPEND AS spend FROM campaign_extracts
  QUALIFY row_number() OVER (PARTITION BY CAMPAIGN_ID ORDER BY _EXTRACTED_AT DESC) = 1),
earned AS (SELECT CAMPAIGN_ID, date_diff('month', since, {parse_date('ORDER_DATE')})::INT AS months_since_signup,
  sum(coalesce(TOTAL_AMOUNT, 0))::DECIMAL(28,2) AS order_value FROM ({_ORDERS}) JOIN signup USING (CUSTOMER_ID) GROUP BY ALL)
SELECT CAMPAIGN_ID, months_since_signup, order_value,
  sum(order_value) OVER (PARTITION BY CAMPAIGN_ID ORDER BY months_since_signup)::DECIMAL(38,2) AS cumulative_value, spend,
  cumulative_value >= spend AS paid_back
FROM earned LEFT JOIN spent USING (CAMPAIGN_ID) WHERE months_since_signup >= 0"""

PRODUCT_PAIRS = f"""
WITH held AS (SELECT DISTINCT ORDER_ID, PRODUCT_ID FROM ({_live(specs.ORDER_LINES)})
  WHERE PRODUCT_ID IS NOT NULL AND ORDER_ID IN (SELECT ORDER_ID FROM ({_ORDERS}))),
per AS (SELECT PRODUCT_ID, count(*) AS n FROM held GROUP BY PRODUCT_ID),
pairs AS (SELECT a.PRODUCT_ID AS product_a, b.PRODUCT_ID AS product_b, count(*) AS shared_orders
  FROM held a JOIN held b ON a.ORDER_ID = b.ORDER_ID AND a.PRODUCT_ID < b.PRODUCT_ID GROUP BY ALL)
SELECT product_a, product_b, shared_orders, a.n AS orders_a, b.n AS orders_b,
  shared_orders * (SELECT count(DISTINCT ORDER_ID) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN per a ON a.PRODUCT_ID = product_a JOIN per b ON b.PRODUCT_ID = product_b"""

PEOPLE_BEHIND_ACCOUNTS = """
WITH RECURSIVE emails AS (SELECT CUSTOMER_ID, trim(EMAIL, E' \\t\\r\\n') AS email FROM customers),
held AS (SELECT DISTINCT CUSTOMER_ID, lower(email) AS contact FROM emails
  WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')
  UNION SELECT CUSTOMER_ID, right(regexp_replace(PHONE, '[^0-9]', '', 'g'), 10) FROM customers
  WHERE length(regexp_replace(PHONE, '[^0-9]', '', 'g')) >= 10),
links AS (SELECT DISTINCT a.CUSTOMER_ID AS u, b.CUSTOMER_ID AS v FROM held a JOIN held b USING (contact)),
reached AS (SELECT DISTINCT CUSTOMER_ID, CUSTOMER_ID AS other FROM customers
  UNION SELECT CUSTOMER_ID, v FROM reached JOIN links ON other = u)
SELECT CUSTOMER_ID, min(other) AS person_id, count(*) AS account_count FROM reached GROUP BY CUSTOMER_ID"""

DEVELOPMENT_RECORDS = f"""
WITH RECURSIVE o AS (SELECT * FROM ({_live(specs.ORDER_HEADERS)}) WHERE {parse_date('ORDER_DATE')} >= TIMESTAMP '2024-04-02'),
l AS (SELECT * FROM ({_live(specs.ORDER_LINES)}) WHERE ORDER_ID IN (SELECT ORDER_ID FROM o)),
a AS (SELECT * FROM ({_live(specs.ADDRESSES)}) WHERE ADDRESS_ID IN (SELECT SHIPPING_ADDRESS_ID FROM o UNION SELECT BILLING_ADDRESS_ID FROM o)),
p AS (SELECT * FROM ({_live(specs.PRODUCTS)}) WHERE INVENTORY_ITEM_ID IN (SELECT PRODUCT_ID FROM l)),
known AS (SELECT CATEGORY_ID, PARENT_CATEGORY_ID FROM ({_live(specs.CATEGORIES)})),
c AS (SELECT * FROM known WHERE CATEGORY_ID IN (SELECT CATEGORY_ID FROM p)
  UNION SELECT known.* FROM known JOIN c ON known.CATEGORY_ID = c.PARENT_CATEGORY_ID)
SELECT 'order_headers' AS table_name, ORDER_ID::VARCHAR AS record_key FROM o UNION ALL SELECT 'order_lines', LINE_ID FROM l
UNION ALL SELECT 'addresses', ADDRESS_ID::VARCHAR FROM a UNION ALL SELECT 'products', INVENTORY_ITEM_ID::VARCHAR FROM p
UNION ALL SELECT 'categories', CATEGORY_ID::VARCHAR FROM c
UNION ALL SELECT 'customers', CUSTOMER_ID::VARCHAR FROM ({_live(specs.CUSTOMERS)})
  WHERE CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM o UNION SELECT CUSTOMER_ID FROM a)
UNION ALL SELECT 'brands', BRAND_ID::VARCHAR FROM ({_live(specs.BRANDS)}) WHERE BRAND_ID IN (SELECT BRAND_ID FROM p)"""


def _disagreement(spec: specs.TableSpec, stored: str) -> str:
    keys = ", ".join(spec.keys)
    name = " || '|' || ".join(f"{k}::VARCHAR" for k in spec.keys)
    wanted = _ORDERS if spec.status_col else _live(spec)
    return (f"SELECT 'stg_{spec.name}' AS table_name, {name} AS record_key, sum(s)::BIGINT AS stored_rows, sum(w)::INT AS wanted_rows "
            f"FROM (SELECT {keys}, 1 AS s, 0 AS w FROM ({stored}) UNION ALL SELECT {keys}, 0, 1 FROM ({wanted})) "
            f"GROUP BY {keys} HAVING sum(s) != sum(w)")


SILVER_DISAGREEMENTS = " UNION ALL ".join(_disagreement(spec, stored) for spec, stored in (
    (specs.ORDER_HEADERS, replay_sql.SILVER_ORDER_HEADERS_TWO_RUNS), (specs.ORDER_LINES, replay_sql.SILVER_ORDER_LINES_TWO_RUNS),
    (specs.PRODUCTS, replay_sql.SILVER_PRODUCTS_TWO_RUNS), (specs.CATEGORIES, replay_sql.SILVER_CATEGORIES_TWO_RUNS),
    (specs.CITY_TIERS, replay_sql.SILVER_CITY_TIERS_TWO_RUNS),
    (specs.REGISTRATION_SOURCES, replay_sql.SILVER_REGISTRATION_SOURCES_TWO_RUNS),
    (specs.INCIDENTS, replay_sql.SILVER_INCIDENTS_TWO_RUNS), (specs.INTERACTIONS, replay_sql.SILVER_INTERACTIONS_TWO_RUNS),
    (specs.SURVEYS, replay_sql.SILVER_SURVEYS_TWO_RUNS)))
