"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state directly.

Each constant computes one job's result straight from the raw export tables,
registered as views under their export names (booking_feed, click_log, ...).
They are an independent second implementation of the cleaning rules, used
by the tests to check the Spark jobs.
"""

# zoned ISO text -> Asia/Bangkok wall clock; zoneless text is UTC; anything else null
_LOCAL = r"""(CASE WHEN regexp_full_match(COL, '\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*(Z|[+-]\d{2}:?\d{2})?\s*')
  THEN timezone('Asia/Bangkok', try_cast(CASE WHEN regexp_matches(COL, '(Z|[+-]\d{2}:?\d{2})\s*$') THEN trim(COL)
                                              ELSE trim(COL) || 'Z' END AS TIMESTAMPTZ)) END)"""


def _local(col: str, whole_seconds: bool) -> str:
    expr = _LOCAL.replace("COL", col)
    return f"date_trunc('second', {expr})" if whole_seconds else expr


# a cart as a list of structs of doubles; carts hold no text values, so quotes and None swap safely
_FIXED = "replace(replace(product_metadata, '''', '\"'), 'None', 'null')"
_ITEMS = (r"(CASE WHEN regexp_full_match(product_metadata, '(?s)\s*\[.*\]\s*') AND json_valid(" + _FIXED + ") "
          "THEN from_json(" + _FIXED + """, '[{"product_id":"DOUBLE","quantity":"DOUBLE","item_price":"DOUBLE"}]') END)""")


def _int(v: str) -> str:
    return f"(CASE WHEN {v} = floor({v}) AND {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


_BOOKING_COLUMNS = """customer_id, booking_id, session_id, payment_method, payment_status,
       TRY_CAST(promo_amount AS INTEGER) AS promo_amount, promo_code, TRY_CAST(shipment_fee AS INTEGER) AS shipment_fee,
       shipment_date_limit_local AS shipment_date_limit, shipment_location_lat, shipment_location_long,
       TRY_CAST(total_amount AS INTEGER) AS total_amount"""

RAW_BOOKINGS = f"""raw AS (
  SELECT *, {_local('created_at', True)} AS created_local,
         {_local('shipment_date_limit', True)} AS shipment_date_limit_local,
         {_ITEMS} AS items
  FROM booking_feed)"""

LINES = RAW_BOOKINGS + f""",
numbered AS (SELECT *, unnest(range(1, len(items) + 1)) AS item_no FROM raw WHERE len(items) > 0),
lines AS (
  SELECT created_local AS created_at, {_BOOKING_COLUMNS},
         {_int('items[item_no].product_id')} AS product_id, {_int('items[item_no].quantity')} AS quantity,
         {_int('items[item_no].item_price')} AS item_price, item_no
  FROM numbered
  UNION ALL
  SELECT created_local AS created_at, {_BOOKING_COLUMNS},
         NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER
  FROM raw WHERE items IS NULL OR len(items) = 0)"""

_Q = _int("x.quantity")
_P = _int("x.item_price")
BOOKINGS = f"""d AS (SELECT DISTINCT * FROM booking_feed),
bk AS (
  SELECT *, {_local('created_at', True)} AS created_local, {_ITEMS} AS items FROM d),
stats AS (
  SELECT *, coalesce(len(items), 0) AS n_items,
         list_sum(list_filter(list_transform(items, lambda x: CAST({_Q} AS BIGINT)), lambda y: y IS NOT NULL)) AS units,
         list_sum(list_filter(list_transform(items, lambda x: CAST({_Q} AS BIGINT) * {_P}), lambda y: y IS NOT NULL)) AS items_value,
         coalesce(payment_status = 'Success', false) AS paid,
         CAST(date_trunc('month', created_local) AS DATE) AS month
  FROM bk)"""

CLICKS = f"""c AS (
  SELECT session_id, event_name, {_local('event_time', False)} AS t, event_id, traffic_source
  FROM (SELECT DISTINCT ON (event_id) * FROM click_log))"""

CART_LINES = f"""WITH {LINES}
SELECT booking_id, item_no, product_id, quantity, item_price FROM lines"""

TRANSACTION_LINES = f"""WITH {LINES}
SELECT * EXCLUDE (item_no) FROM lines"""

BOOKING_TIME_LOCALIZE = f"""WITH {RAW_BOOKINGS}
SELECT booking_id, created_at AS created_at_raw, created_local AS created_at,
       shipment_date_limit_local AS shipment_date_limit,
       (created_at IS NOT NULL AND created_local IS NULL)
       OR (shipment_date_limit IS NOT NULL AND shipment_date_limit_local IS NULL) AS bad_time
FROM raw"""

DIM_PAYMENT = f"""WITH {LINES}
SELECT CAST(row_number() OVER (ORDER BY payment_method ASC NULLS LAST, payment_status ASC NULLS LAST) AS BIGINT) AS payment_id,
       payment_method, payment_status
FROM (SELECT DISTINCT payment_method, payment_status FROM lines)"""

DIM_PROMOTION = f"""WITH {LINES}
SELECT CAST(row_number() OVER (ORDER BY promo_code ASC NULLS LAST, promo_amount ASC NULLS LAST) AS BIGINT) AS promotion_id,
       promo_code, promo_amount
FROM (SELECT DISTINCT promo_code, promo_amount FROM lines WHERE promo_code IS NOT NULL)"""

DIM_SHIPMENT = f"""WITH {LINES}
SELECT CAST(row_number() OVER (ORDER BY shipment_fee ASC NULLS LAST, shipment_date_limit ASC NULLS LAST,
                                        shipment_location_lat ASC NULLS LAST, shipment_location_long ASC NULLS LAST) AS BIGINT)
         AS shipment_id,
       shipment_fee, shipment_date_limit, shipment_location_lat, shipment_location_long
FROM (SELECT DISTINCT shipment_fee, shipment_date_limit, shipment_location_lat, shipment_location_long FROM lines)"""

MONTHLY_REVENUE_BY_PAYMENT = f"""WITH {LINES}
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, payment_method,
       count(DISTINCT booking_id) AS orders,
       CAST(sum(CASE WHEN quantity IS NOT NULL AND item_price IS NOT NULL THEN quantity END) AS BIGINT) AS units,
       CAST(sum(CASE WHEN quantity IS NOT NULL AND item_price IS NOT NULL
                     THEN CAST(quantity AS BIGINT) * item_price END) AS BIGINT) AS revenue
FROM lines WHERE payment_status = 'Success' AND created_at IS NOT NULL
GROUP BY ALL"""

CUSTOMER_SPEND = f"""WITH {BOOKINGS}
SELECT customer_id, count(DISTINCT booking_id) AS orders, CAST(sum(items_value) AS BIGINT) AS items_value,
       CAST(sum(coalesce(total_amount, 0)) AS BIGINT) AS paid_total,
       min(created_local) AS first_order, max(created_local) AS last_order,
       customer_id IN (SELECT customer_id FROM shopper_feed WHERE customer_id IS NOT NULL) AS known
FROM stats WHERE paid AND customer_id IS NOT NULL
GROUP BY customer_id"""

PAYMENT_FAILURE_RATE = f"""WITH {BOOKINGS}
SELECT month, payment_method, count(*) AS bookings, count(*) FILTER (WHERE payment_status = 'Failed') AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'Failed') AS DOUBLE) / count(*) AS failure_rate
FROM stats WHERE created_local IS NOT NULL AND payment_status IN ('Success', 'Failed')
GROUP BY ALL"""

BASKET_SIZE_DISTRIBUTION = f"""WITH {BOOKINGS}
SELECT CAST(n_items AS INTEGER) AS items, count(*) AS bookings, CAST(sum(units) AS BIGINT) AS total_units
FROM stats WHERE paid GROUP BY 1"""

PROMO_EFFECTIVENESS = f"""WITH {BOOKINGS}
SELECT promo_code, count(DISTINCT booking_id) AS bookings,
       count(DISTINCT booking_id) FILTER (WHERE paid) AS paid,
       CAST(coalesce(sum(coalesce(TRY_CAST(promo_amount AS INTEGER), 0)) FILTER (WHERE paid), 0) AS BIGINT) AS discount,
       avg(items_value) FILTER (WHERE paid) AS avg_items_value
FROM stats WHERE promo_code IS NOT NULL GROUP BY 1"""

REPEATED_BOOKINGS = """WITH per_row AS (SELECT *, count(*) AS copies FROM booking_feed GROUP BY ALL)
SELECT booking_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       coalesce(list_sort(list_distinct(list(payment_status) FILTER (WHERE payment_status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses
FROM per_row GROUP BY booking_id HAVING sum(copies) >= 2"""

KEY_VIOLATIONS = """WITH p AS (SELECT id AS k, count(*) AS copies FROM product_feed GROUP BY id, gender, masterCategory, subCategory,
                                articleType, baseColour, season, year, usage, productDisplayName),
s AS (SELECT customer_id AS k, count(*) AS copies FROM shopper_feed GROUP BY customer_id, first_name, last_name, username,
      email, gender, birthdate, device_type, device_id, device_version, home_location_lat, home_location_long,
      home_location, home_country, first_join_date)
SELECT 'product_feed' AS table_name, k AS key_value, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM p GROUP BY k HAVING k IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'shopper_feed', k, CAST(sum(copies) AS BIGINT), count(*)
FROM s GROUP BY k HAVING k IS NULL OR sum(copies) > 1"""

HIGH_WATER_MARKS = """SELECT 'product' AS table_name, 'id' AS key_column, CAST(coalesce(max(id), 0) AS VARCHAR) AS mark FROM product_feed
UNION ALL
SELECT 'customer', 'customer_id', CAST(coalesce(max(customer_id), 0) AS VARCHAR) FROM shopper_feed
UNION ALL
SELECT 'transaction', 'booking_id', coalesce(max(lower(booking_id)), '00000000-0000-0000-0000-000000000000') FROM booking_feed"""

PRODUCT_YEAR = """SELECT id, coalesce(TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER), 0) AS year FROM product_feed"""

SESSION_SUMMARY = f"""WITH {CLICKS}
SELECT session_id, min(t) AS first_event, max(t) AS last_event, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'SEARCH') AS searches,
       count(*) FILTER (WHERE event_name = 'ADD_TO_CART') AS cart_adds,
       coalesce(bool_or(event_name = 'BOOKING'), false) AS booked, min(traffic_source) AS traffic_source,
       CAST(floor(date_diff('microsecond', min(t), max(t)) / 1000000) AS BIGINT) AS duration_seconds
FROM c GROUP BY session_id"""

CRAWLER_SESSIONS = f"""WITH {CLICKS}
SELECT session_id, count(*) AS events, count(DISTINCT CAST(t AS DATE)) AS active_days,
       min(t) AS first_event, max(t) AS last_event
FROM c GROUP BY session_id HAVING count(*) > 1000 OR count(DISTINCT CAST(t AS DATE)) > 30"""

LATE_CLICK_EVENTS = r"""WITH m AS (SELECT "timestamp" AS published, decode(value) AS v FROM click_messages),
ok AS (SELECT published, json_extract_string(v, '$.event_time') AS et FROM m
       WHERE CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT'),
e AS (SELECT published,
             CASE WHEN regexp_full_match(et, '\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*(Z|[+-]\d{2}:?\d{2})?\s*')
                  THEN try_cast(regexp_replace(et, '(Z|[+-]\d{2}:?\d{2})\s*$', '') AS TIMESTAMP) END AS t
      FROM ok)
SELECT CAST(t AS DATE) AS event_day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(published) - epoch_us(t - INTERVAL 7 HOUR) > 3600000000) AS late,
       CAST(floor(max(epoch_us(published) - epoch_us(t - INTERVAL 7 HOUR)) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM e WHERE t IS NOT NULL GROUP BY 1"""

_ISO_RE = r"'\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*(Z|[+-]\d{2}:?\d{2})?\s*'"


def _wire_number(key: str) -> str:
    v = f"CAST(json_extract(v, '$.{key}') AS DOUBLE)"
    return (f"(CASE WHEN json_type(v, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN {_int(v)} END) AS {key}")


def _wire_text(key: str) -> str:
    return f"json_extract_string(v, '$.{key}') AS {key}"


CLICK_DECODE = rf"""WITH m AS (SELECT partition, "offset", decode(value) AS v FROM click_messages),
ok AS (SELECT * FROM m WHERE CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT')
SELECT partition, "offset", {_wire_text('session_id')}, {_wire_text('event_name')},
       CASE WHEN regexp_full_match(json_extract_string(v, '$.event_time'), {_ISO_RE})
            THEN try_cast(regexp_replace(json_extract_string(v, '$.event_time'), '(Z|[+-]\d{{2}}:?\d{{2}})\s*$', '')
                          AS TIMESTAMP) END AS event_time,
       {_wire_text('event_id')}, {_wire_text('traffic_source')},
       {_wire_number('product_id')}, {_wire_number('quantity')}, {_wire_number('item_price')},
       {_wire_text('payment_status')}, {_wire_text('search_keywords')}, {_wire_text('promo_code')},
       {_wire_number('promo_amount')}
FROM ok"""

MALFORMED_MESSAGES = """SELECT partition, "offset", "timestamp", decode(value) AS value FROM click_messages
WHERE coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END, '') <> 'OBJECT'"""

REFERENCE_SQL = {
    "cart_lines": CART_LINES,
    "transaction_ingest": TRANSACTION_LINES,
    "booking_time_localize": BOOKING_TIME_LOCALIZE,
    "dim_payment": DIM_PAYMENT,
    "dim_promotion": DIM_PROMOTION,
    "dim_shipment": DIM_SHIPMENT,
    "monthly_revenue_by_payment": MONTHLY_REVENUE_BY_PAYMENT,
    "customer_spend": CUSTOMER_SPEND,
    "payment_failure_rate": PAYMENT_FAILURE_RATE,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "promo_effectiveness": PROMO_EFFECTIVENESS,
    "product_year": PRODUCT_YEAR,
    "session_summary": SESSION_SUMMARY,
    "crawler_sessions": CRAWLER_SESSIONS,
}

# -- catalogue, customers and marts ---------------------------------------------

_TOKENS = "('NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>', '')"
_SHOPPER_TOKENS = "('NA', 'N/A', 'NULL', 'null', 'NaN', 'None', '')"
_WS = r"[\s\p{Z}]"
_AUDIENCE = "(?:unisex|girl's|boy's|girls|boys|kids|teen|mens|men)"


def _tok(col: str, tokens: str = _TOKENS) -> str:
    return f"(CASE WHEN {col} IN {tokens} THEN NULL ELSE {col} END)"


def _brand(name: str) -> str:
    pattern = f"'(?is)^(.*?){_WS}+{_AUDIENCE.replace(chr(39), chr(39) * 2)}\\b'"
    before = f"(CASE WHEN regexp_matches({name}, {pattern}) THEN regexp_extract({name}, {pattern}, 1) END)"
    first = f"nullif(regexp_extract({name}, '([^\\s\\p{{Z}}]+)', 1), '')"
    return f"regexp_replace(coalesce({before}, {first}), '^{_WS}+|{_WS}+$', '', 'g')"


PRODUCTS = f"""prod AS (
  SELECT TRY_CAST(id AS INTEGER) AS id, {_tok('gender')} AS gender, {_tok('masterCategory')} AS master_category,
         {_tok('subCategory')} AS sub_category, {_tok('articleType')} AS article_type,
         {_tok('baseColour')} AS base_colour, {_tok('season')} AS season,
         coalesce(TRY_CAST(trunc(TRY_CAST({_tok('year')} AS DOUBLE)) AS INTEGER), 0) AS year,
         {_tok('usage')} AS usage, {_tok('productDisplayName')} AS product_display_name,
         {_brand(_tok('productDisplayName'))} AS brand
  FROM product_feed),
attrs AS (
  SELECT id AS product_id, min(brand) AS brand,
         first(master_category ORDER BY master_category ASC NULLS LAST, sub_category ASC NULLS LAST) AS master_category,
         first(sub_category ORDER BY master_category ASC NULLS LAST, sub_category ASC NULLS LAST) AS sub_category
  FROM prod WHERE id IS NOT NULL GROUP BY id)"""

_DATE_RE = r"'\d{4}-\d{2}-\d{2}'"


def _date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, {_DATE_RE}) THEN TRY_CAST({col} AS DATE) END)"


CUSTOMERS = f"""cust AS (
  SELECT customer_id, {_tok('first_name', _SHOPPER_TOKENS)} AS first_name, {_tok('last_name', _SHOPPER_TOKENS)} AS last_name,
         {_tok('username', _SHOPPER_TOKENS)} AS username, {_tok('email', _SHOPPER_TOKENS)} AS email,
         {_tok('gender', _SHOPPER_TOKENS)} AS gender, {_date(_tok('birthdate', _SHOPPER_TOKENS))} AS birthdate,
         {_tok('device_type', _SHOPPER_TOKENS)} AS device_type, {_tok('device_id', _SHOPPER_TOKENS)} AS device_id,
         {_tok('device_version', _SHOPPER_TOKENS)} AS device_version, home_location_lat, home_location_long,
         {_tok('home_location', _SHOPPER_TOKENS)} AS home_location, {_tok('home_country', _SHOPPER_TOKENS)} AS home_country,
         {_date(_tok('first_join_date', _SHOPPER_TOKENS))} AS first_join_date
  FROM shopper_feed)"""

PAID_ITEMS = f"""items AS (
  SELECT booking_id, customer_id, month, {_int('it.product_id')} AS product_id, {_int('it.quantity')} AS quantity,
         {_int('it.item_price')} AS item_price,
         CAST({_int('it.quantity')} AS BIGINT) * {_int('it.item_price')} AS value
  FROM (SELECT booking_id, customer_id, month, unnest(items) AS it FROM stats WHERE paid))"""

PRODUCT_INGEST = f"""WITH {PRODUCTS}
SELECT * FROM prod"""

PRODUCT_BRAND = f"""SELECT id, productDisplayName AS product_display_name, {_brand('productDisplayName')} AS brand FROM product_feed"""

DIM_PRODUCT = f"""WITH {PRODUCTS}
SELECT id AS product_id, product_display_name AS display_name, brand, master_category, sub_category, article_type,
       gender, base_colour AS colour, year, usage, season
FROM (SELECT DISTINCT * FROM prod)"""

CUSTOMER_INGEST = f"""WITH {CUSTOMERS}
SELECT * FROM cust"""

DIM_CUSTOMER = f"""WITH {CUSTOMERS}
SELECT customer_id, first_name, last_name, username, email, gender, birthdate AS dob, home_location,
       home_country AS country, first_join_date, device_id, device_type, device_version, home_location_long,
       home_location_lat
FROM (SELECT DISTINCT * FROM cust)"""

BRAND_REVENUE = f"""WITH {BOOKINGS}, {PRODUCTS}, {PAID_ITEMS}
SELECT a.brand, CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum(i.value) AS BIGINT) AS revenue,
       count(DISTINCT i.booking_id) AS orders
FROM items i LEFT JOIN attrs a ON i.product_id = a.product_id
GROUP BY a.brand"""

CATEGORY_MIX = f"""WITH {BOOKINGS}, {PRODUCTS}, {PAID_ITEMS},
per AS (
  SELECT i.month, a.master_category, a.sub_category, CAST(sum(i.quantity) AS BIGINT) AS units,
         CAST(sum(i.value) AS BIGINT) AS revenue
  FROM items i LEFT JOIN attrs a ON i.product_id = a.product_id
  WHERE i.month IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
               THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM per"""

TOP_PRODUCTS_PER_CATEGORY = f"""WITH {BOOKINGS}, {PRODUCTS}, {PAID_ITEMS},
r AS (
  SELECT a.master_category, i.product_id, CAST(sum(i.value) AS BIGINT) AS revenue
  FROM items i JOIN attrs a ON i.product_id = a.product_id
  GROUP BY ALL HAVING sum(i.value) IS NOT NULL)
SELECT master_category, product_id, revenue,
       CAST(rank() OVER (PARTITION BY master_category ORDER BY revenue DESC) AS INTEGER) AS rank
FROM r QUALIFY rank() OVER (PARTITION BY master_category ORDER BY revenue DESC) <= 10"""

COUNTRY_REVENUE = f"""WITH {BOOKINGS},
home AS (
  SELECT customer_id,
         first(home_country ORDER BY home_country ASC NULLS LAST, home_location ASC NULLS LAST) AS home_country,
         first(home_location ORDER BY home_country ASC NULLS LAST, home_location ASC NULLS LAST) AS home_location
  FROM shopper_feed WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT h.home_country, h.home_location, CAST(sum(s.items_value) AS BIGINT) AS revenue,
       count(DISTINCT s.customer_id) AS buyers, count(DISTINCT s.booking_id) AS orders
FROM stats s LEFT JOIN home h ON s.customer_id = h.customer_id
WHERE s.paid GROUP BY ALL"""

REPEAT_PURCHASE_RATE = f"""WITH {BOOKINGS},
pc AS (SELECT customer_id, count(DISTINCT booking_id) AS n FROM stats WHERE paid AND customer_id IS NOT NULL GROUP BY 1),
home AS (SELECT customer_id, min(home_country) AS home_country FROM shopper_feed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT h.home_country, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM pc LEFT JOIN home h ON pc.customer_id = h.customer_id GROUP BY 1"""

NEW_CUSTOMERS_BY_MONTH = f"""WITH {BOOKINGS},
j AS (SELECT customer_id, min({_date('first_join_date')}) AS joined_on FROM shopper_feed
      WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min({_date('first_join_date')}) IS NOT NULL),
conv AS (SELECT DISTINCT j.customer_id FROM j JOIN stats s ON s.customer_id = j.customer_id
         WHERE s.paid AND datediff('day', j.joined_on, CAST(s.created_local AS DATE)) BETWEEN 0 AND 30)
SELECT CAST(date_trunc('month', joined_on) AS DATE) AS month, count(*) AS joined, count(conv.customer_id) AS converted
FROM j LEFT JOIN conv ON j.customer_id = conv.customer_id GROUP BY 1"""

COHORT_RETENTION = f"""WITH {BOOKINGS},
act AS (SELECT DISTINCT customer_id, month FROM stats WHERE paid AND customer_id IS NOT NULL AND month IS NOT NULL),
coh AS (SELECT customer_id, min(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
lm AS (SELECT max(month) AS last_month FROM act),
grid AS (SELECT cohort, cohort_size, k AS months_after FROM sizes, range(0, 13) t(k), lm
         WHERE cohort + to_months(k) <= last_month),
cnt AS (SELECT coh.cohort, datediff('month', coh.cohort, act.month) AS k, count(*) AS active
        FROM act JOIN coh ON act.customer_id = coh.customer_id GROUP BY 1, 2)
SELECT g.cohort, CAST(g.months_after AS INTEGER) AS months_after, g.cohort_size, coalesce(c.active, 0) AS active,
       CAST(coalesce(c.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN cnt c ON c.cohort = g.cohort AND c.k = g.months_after"""

MONTHLY_GROWTH = f"""WITH {BOOKINGS},
pm AS (SELECT month, coalesce(CAST(sum(items_value) AS BIGINT), 0) AS revenue, count(DISTINCT booking_id) AS orders,
              count(DISTINCT customer_id) AS customers
       FROM stats WHERE paid AND created_local IS NOT NULL GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM pm),
f AS (SELECT span.month, coalesce(pm.revenue, 0) AS revenue, coalesce(pm.orders, 0) AS orders,
             coalesce(pm.customers, 0) AS customers
      FROM span LEFT JOIN pm ON pm.month = span.month)
SELECT *, CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
               THEN revenue / lag(revenue) OVER (ORDER BY month) - 1 END AS revenue_growth
FROM f"""

AGE_BAND_SPEND = f"""WITH {BOOKINGS},
a AS (SELECT customer_id, first(bd ORDER BY bd ASC NULLS LAST, gender ASC NULLS LAST) AS bd,
             first(gender ORDER BY bd ASC NULLS LAST, gender ASC NULLS LAST) AS gender
      FROM (SELECT customer_id, {_date('birthdate')} AS bd, gender FROM shopper_feed WHERE customer_id IS NOT NULL)
      GROUP BY 1),
j AS (SELECT s.customer_id, s.booking_id, s.items_value, a.bd, a.gender, CAST(s.created_local AS DATE) AS d
      FROM stats s LEFT JOIN a ON s.customer_id = a.customer_id WHERE s.paid),
ages AS (SELECT *, year(d) - year(bd) - CASE WHEN month(d) < month(bd) OR (month(d) = month(bd) AND day(d) < day(bd))
                                              THEN 1 ELSE 0 END AS age FROM j)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 24 THEN '18-24'
            WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' ELSE '55+' END AS age_band,
       gender, count(DISTINCT customer_id) AS buyers, count(DISTINCT booking_id) AS orders,
       CAST(sum(items_value) AS BIGINT) AS revenue
FROM ages GROUP BY ALL"""

# click metadata read with regular expressions: an independent reading of the dict literal
_META_OK = r"regexp_full_match(event_metadata, '(?s)\s*\{.*\}\s*')"


def _meta_number(key: str) -> str:
    raw = f"TRY_CAST(nullif(regexp_extract(event_metadata, '''{key}'': ([-0-9.eE+]+)', 1), '') AS DOUBLE)"
    return f"(CASE WHEN {_META_OK} THEN {_int(raw)} END)"


def _meta_text(key: str) -> str:
    quoted = (f"regexp_extract(event_metadata, '''{key}'': (?:''((?:[^''\\\\]|\\\\.)*)''|\"((?:[^\"\\\\]|\\\\.)*)\")', "
              f"['a', 'b'])")
    picked = f"coalesce(nullif({quoted}.a, ''), nullif({quoted}.b, ''))"
    return f"(CASE WHEN {_META_OK} THEN regexp_replace({picked}, '\\\\(.)', '\\1', 'g') END)"


CLICK_META = f"""cm AS (
  SELECT session_id, event_name, {_local('event_time', False)} AS t, event_id, traffic_source,
         {_meta_number('quantity')} AS quantity, {_meta_number('item_price')} AS item_price,
         {_meta_text('payment_status')} AS payment_status, {_meta_text('search_keywords')} AS search_keywords
  FROM (SELECT DISTINCT ON (event_id) * FROM click_log))"""

SESSION_FUNNEL = f"""WITH {CLICK_META},
s AS (SELECT session_id, min(t) AS first_t, bool_or(event_name = 'ITEM_DETAIL') AS viewed,
             bool_or(event_name = 'ADD_TO_CART') AS carted, bool_or(event_name = 'BOOKING') AS booked,
             bool_or(event_name = 'BOOKING' AND payment_status = 'Success') AS paid
      FROM cm GROUP BY 1)
SELECT CAST(date_trunc('month', first_t) AS DATE) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE carted) AS carted,
       count(*) FILTER (WHERE booked) AS booked, count(*) FILTER (WHERE paid) AS paid
FROM s WHERE first_t IS NOT NULL GROUP BY 1"""

CART_ABANDONMENT = f"""WITH {CLICK_META},
s AS (SELECT session_id, min(t) AS first_t, bool_or(event_name = 'ADD_TO_CART') AS carted,
             bool_or(event_name = 'BOOKING') AS booked,
             sum(CASE WHEN event_name = 'ADD_TO_CART' THEN CAST(quantity AS BIGINT) * item_price END) AS cart_value
      FROM cm GROUP BY 1)
SELECT CAST(first_t AS DATE) AS day, count(*) AS carting_sessions, count(*) FILTER (WHERE NOT booked) AS abandoned,
       CAST(sum(cart_value) FILTER (WHERE NOT booked) AS BIGINT) AS abandoned_value
FROM s WHERE carted AND first_t IS NOT NULL GROUP BY 1"""

TRAFFIC_SOURCE_CONVERSION = f"""WITH {BOOKINGS}, {CLICKS},
s AS (SELECT session_id, min(t) AS first_t, min(traffic_source) AS traffic_source FROM c GROUP BY 1),
pb AS (SELECT session_id, sum(items_value) AS revenue FROM stats WHERE paid GROUP BY 1)
SELECT CAST(date_trunc('month', s.first_t) AS DATE) AS month, s.traffic_source, count(*) AS sessions,
       count(pb.session_id) AS converted, CAST(sum(pb.revenue) AS BIGINT) AS revenue
FROM s LEFT JOIN pb ON s.session_id = pb.session_id
WHERE s.first_t IS NOT NULL GROUP BY ALL"""

TOP_SEARCH_KEYWORDS = rf"""WITH {CLICK_META},
p AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month,
             nullif(trim(regexp_replace(lower(search_keywords), '{_WS}+', ' ', 'g')), '') AS phrase, session_id
      FROM cm WHERE event_name = 'SEARCH' AND t IS NOT NULL),
cnt AS (SELECT month, phrase, count(*) AS searches, count(DISTINCT session_id) AS sessions
        FROM p WHERE phrase IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY searches DESC, phrase ASC) AS INTEGER) AS rank,
       phrase, searches, sessions
FROM cnt QUALIFY row_number() OVER (PARTITION BY month ORDER BY searches DESC, phrase ASC) <= 20"""

FACT_KEY_COVERAGE = f"""WITH {LINES}
SELECT 'customer_id' AS key_column, count(*) AS fact_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows
FROM lines
UNION ALL SELECT 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM lines
UNION ALL SELECT 'payment_id', count(*), count(*) FILTER (WHERE payment_method IS NULL OR payment_status IS NULL) FROM lines
UNION ALL SELECT 'shipment_id', count(*), count(*) FILTER (WHERE shipment_fee IS NULL OR shipment_date_limit IS NULL
       OR shipment_location_lat IS NULL OR shipment_location_long IS NULL) FROM lines
UNION ALL SELECT 'promotion_id', count(*), count(*) FILTER (WHERE promo_code IS NULL OR promo_amount IS NULL) FROM lines"""

UNREFERENCED_SHIPMENTS = f"""SELECT * FROM ({DIM_SHIPMENT})
WHERE shipment_fee IS NULL OR shipment_date_limit IS NULL OR shipment_location_lat IS NULL
   OR shipment_location_long IS NULL"""

ORPHAN_LINES = f"""WITH {LINES}
SELECT booking_id, item_no, 'customer' AS kind, customer_id AS missing_id FROM lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper_feed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT booking_id, item_no, 'product', CAST(product_id AS BIGINT) FROM lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product_feed WHERE id IS NOT NULL)"""

REFERENCE_SQL.update({
    "product_ingest": PRODUCT_INGEST,
    "product_brand": PRODUCT_BRAND,
    "dim_product": DIM_PRODUCT,
    "customer_ingest": CUSTOMER_INGEST,
    "dim_customer": DIM_CUSTOMER,
    "brand_revenue": BRAND_REVENUE,
    "category_mix": CATEGORY_MIX,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "country_revenue": COUNTRY_REVENUE,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH,
    "cohort_retention": COHORT_RETENTION,
    "monthly_growth": MONTHLY_GROWTH,
    "age_band_spend": AGE_BAND_SPEND,
    "session_funnel": SESSION_FUNNEL,
    "cart_abandonment": CART_ABANDONMENT,
    "traffic_source_conversion": TRAFFIC_SOURCE_CONVERSION,
    "top_search_keywords": TOP_SEARCH_KEYWORDS,
    "fact_key_coverage": FACT_KEY_COVERAGE,
    "unreferenced_shipments": UNREFERENCED_SHIPMENTS,
})

# -- clicks, totals, scores and types ---------------------------------------------

CLICK_FLAT = f"""flat AS (
  SELECT session_id, event_name, {_local('event_time', False)} AS event_time, event_id, traffic_source,
         {_meta_number('product_id')} AS product_id, {_meta_number('quantity')} AS quantity,
         {_meta_number('item_price')} AS item_price, {_meta_text('payment_status')} AS payment_status,
         {_meta_text('search_keywords')} AS search_keywords, {_meta_text('promo_code')} AS promo_code,
         {_meta_number('promo_amount')} AS promo_amount
  FROM click_log)"""

CLICK_FLATTEN = f"""WITH {CLICK_FLAT}
SELECT * FROM flat"""

CLICK_FIRST_N = f"""WITH {CLICK_FLAT}
SELECT * FROM flat ORDER BY event_time ASC NULLS LAST, event_id ASC NULLS LAST LIMIT 100"""

BOOKING_TOTAL_MISMATCH = f"""WITH {BOOKINGS},
e AS (SELECT booking_id, CAST(TRY_CAST(total_amount AS INTEGER) AS BIGINT) AS total_amount,
             items_value - coalesce(TRY_CAST(promo_amount AS INTEGER), 0) + TRY_CAST(shipment_fee AS INTEGER) AS expected
      FROM stats
      WHERE n_items > 0 AND list_bool_and(list_transform(items, lambda x: {_Q} IS NOT NULL AND {_P} IS NOT NULL)))
SELECT booking_id, total_amount, CAST(expected AS BIGINT) AS expected, CAST(total_amount - expected AS BIGINT) AS diff
FROM e WHERE total_amount <> expected"""

CUSTOMER_RFM = f"""WITH {BOOKINGS},
r AS (SELECT customer_id, datediff('day', max(CAST(created_local AS DATE)), DATE '2025-01-01') AS recency_days,
             count(DISTINCT booking_id) AS frequency, CAST(sum(items_value) AS BIGINT) AS monetary
      FROM stats WHERE paid AND customer_id IS NOT NULL AND created_local IS NOT NULL GROUP BY 1)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id ASC) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id ASC) AS INTEGER) AS m_score
FROM r"""

_UUID_RE = ("'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
            "|[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}'")


def _shopper_violation(col: str, bad: str) -> str:
    v = _tok(col, _SHOPPER_TOKENS)
    return (f"SELECT 'shopper_feed' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, '{col}' AS column_name, "
            f"{v} AS raw_value FROM shopper_feed WHERE {v} IS NOT NULL AND {bad.replace('V', v)}")


def _booking_violation(col: str, bad: str, raw: str = None) -> str:
    raw = raw or col
    return (f"SELECT 'booking_feed', booking_id, '{col}', CAST({raw} AS VARCHAR) FROM booking_feed "
            f"WHERE {col} IS NOT NULL AND {bad}")


TYPE_VIOLATIONS = "\nUNION ALL\n".join([
    _shopper_violation("gender", "length(V) <> 1"),
    _shopper_violation("birthdate", f"{_date('V')} IS NULL"),
    _shopper_violation("first_join_date", f"{_date('V')} IS NULL"),
    _booking_violation("created_at", f"{_local('created_at', True)} IS NULL"),
    _booking_violation("shipment_date_limit", f"{_local('shipment_date_limit', True)} IS NULL"),
    _booking_violation("booking_id", f"NOT regexp_full_match(booking_id, {_UUID_RE})"),
    _booking_violation("session_id", f"NOT regexp_full_match(session_id, {_UUID_RE})"),
    *[_booking_violation(c, f"{c} NOT BETWEEN -2147483648 AND 2147483647")
      for c in ("promo_amount", "shipment_fee", "total_amount")],
])

REFERENCE_SQL.update({
    "customer_rfm": CUSTOMER_RFM,
})

BOOKING_CLICK_RECONCILIATION = f"""WITH {BOOKINGS}, {CLICK_META},
b AS (SELECT session_id, min(month) AS b_month, bool_or(paid) AS b_paid FROM stats GROUP BY 1),
c AS (SELECT session_id, min(t) AS c_first, bool_or(coalesce(payment_status = 'Success', false)) AS c_paid
      FROM cm WHERE event_name = 'BOOKING' GROUP BY 1),
j AS (SELECT coalesce(b.b_month, CAST(date_trunc('month', c.c_first) AS DATE)) AS month, b.b_paid, c.c_paid
      FROM b FULL OUTER JOIN c ON b.session_id = c.session_id)
SELECT month,
       count(*) FILTER (WHERE b_paid IS NOT NULL) AS booking_sessions,
       count(*) FILTER (WHERE c_paid IS NOT NULL) AS event_sessions,
       count(*) FILTER (WHERE b_paid IS NOT NULL AND c_paid IS NOT NULL) AS matched,
       count(*) FILTER (WHERE b_paid IS NOT NULL AND c_paid IS NOT NULL AND b_paid <> c_paid) AS paid_mismatch,
       count(*) FILTER (WHERE b_paid IS NOT NULL AND c_paid IS NULL) AS unmatched_bookings,
       count(*) FILTER (WHERE c_paid IS NOT NULL AND b_paid IS NULL) AS unmatched_events
FROM j GROUP BY 1"""

METADATA_KEY_CENSUS = r"""WITH m AS (
  SELECT event_name, event_metadata AS meta FROM click_log
  WHERE regexp_full_match(event_metadata, '(?s)\s*\{.*\}\s*')),
keys AS (SELECT event_name, unnest(regexp_extract_all(meta, '[{,]\s*''([A-Za-z_][A-Za-z0-9_]*)'': ', 1)) AS meta_key,
                meta FROM m)
SELECT event_name, meta_key, count(*) AS rows,
       count(*) FILTER (WHERE regexp_matches(meta, '''' || meta_key || ''': None\b')) AS null_values,
       meta_key IN ('product_id', 'quantity', 'item_price', 'payment_status', 'search_keywords', 'promo_code',
                    'promo_amount') AS known
FROM keys GROUP BY event_name, meta_key"""

ALSO_BOUGHT = f"""WITH {LINES},
baskets AS (SELECT DISTINCT booking_id, product_id FROM lines WHERE payment_status = 'Success' AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
          FROM baskets x JOIN baskets y ON x.booking_id = y.booking_id AND x.product_id <> y.product_id GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS INTEGER) AS rank FROM pairs)
SELECT r.product_id, rank, companion_id, together,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT booking_id) FROM baskets) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM ranked r JOIN sold s ON s.product_id = r.product_id JOIN sold t ON t.product_id = companion_id WHERE rank <= 10"""

DAILY_BUSINESS_REPORT = f"""WITH {BOOKINGS},
visits AS (SELECT CAST({_local('event_time', False)} AS DATE) AS day, session_id FROM click_log
           UNION ALL SELECT CAST(event_time AS DATE), session_id FROM ({CLICK_DECODE})),
b AS (SELECT *, CAST(created_local AS DATE) AS day FROM stats WHERE created_local IS NOT NULL),
days AS (SELECT DISTINCT day FROM (SELECT day FROM visits UNION ALL SELECT day FROM b) WHERE day IS NOT NULL),
first AS (SELECT customer_id, min(day) AS day FROM b WHERE paid AND customer_id IS NOT NULL GROUP BY 1),
sold AS (SELECT day, {_int('x.product_id')} AS product_id, coalesce(sum(CAST({_Q} AS BIGINT) * {_P}), 0) AS value
         FROM (SELECT day, unnest(items) AS x FROM b WHERE paid) GROUP BY ALL)
SELECT d.day, (SELECT count(DISTINCT session_id) FROM visits v WHERE v.day = d.day) AS sessions,
       (SELECT count(DISTINCT booking_id) FROM b WHERE b.day = d.day AND paid) AS orders,
       (SELECT count(DISTINCT booking_id) FROM b WHERE b.day = d.day AND payment_status = 'Failed') AS failed,
       (SELECT count(DISTINCT customer_id) FROM b WHERE b.day = d.day AND paid) AS buyers,
       (SELECT count(*) FROM first f WHERE f.day = d.day) AS new_buyers,
       (SELECT CAST(coalesce(sum(items_value), 0) AS BIGINT) FROM b WHERE b.day = d.day AND paid) AS revenue,
       (SELECT CAST(coalesce(sum(items_value), 0) AS BIGINT) FROM b WHERE b.day BETWEEN d.day - 6 AND d.day AND paid) AS revenue_7d,
       (SELECT arg_min(product_id, (-value, product_id)) FROM sold s WHERE s.day = d.day AND product_id IS NOT NULL) AS top_product_id
FROM days d"""

REFERENCE_SQL.update({
    "also_bought": ALSO_BOUGHT,
    "daily_business_report": DAILY_BUSINESS_REPORT,
})
