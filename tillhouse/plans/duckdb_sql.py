"""Independent DuckDB SQL implementations of the modelling queries, used as reference results in tests."""

CUSTOMER_COLUMNS_SQL = "customer_name, segment, state, country, market, region"
ATTRIBUTES = "product_name, category, sub_category"
MEASURES = "sales, quantity, discount, profit, shipping_cost"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a string column as a date."""
    return rf"""CASE
        WHEN {column} LIKE '%0000' THEN NULL
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({column}, '%m/%d/%Y')
        WHEN regexp_full_match({column}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({column}, '%d-%m-%Y')
    END::DATE"""


def _parse_number_sql(column: str, data_type: str) -> str:
    number_sql = rf"regexp_extract({column}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    return f"TRY_CAST({number_sql} AS {data_type})"


def typed_lines(table: str) -> str:
    """Return SQL that casts the dates and measures of a raw feed to their warehouse types."""
    quantity_sql = _parse_number_sql("quantity", "DECIMAL(38, 24)")
    return f"""(
        SELECT * REPLACE (
            {parse_date_sql("order_date")} AS order_date,
            {parse_date_sql("ship_date")} AS ship_date,
            {_parse_number_sql("sales", "DECIMAL(12, 4)")} AS sales,
            CASE WHEN {quantity_sql} = floor({quantity_sql}) THEN TRY_CAST({quantity_sql} AS INTEGER) END AS quantity,
            {_parse_number_sql("discount", "DECIMAL(6, 4)")} AS discount,
            {_parse_number_sql("profit", "DECIMAL(12, 4)")} AS profit,
            {_parse_number_sql("shipping_cost", "DECIMAL(10, 4)")} AS shipping_cost)
        FROM {table})"""


LOADABLE_PREDICATE = "order_id NOTNULL AND order_date NOTNULL AND customer_name NOTNULL AND product_id NOTNULL"


def loadable_lines(table: str) -> str:
    """Return SQL that parses a raw feed and selects the rows with all required values."""
    return f"(SELECT * FROM {typed_lines(table)} WHERE {LOADABLE_PREDICATE})"


def resolved_daily_attributes(lines_sql: str) -> str:
    """Return SQL that resolves one set of attributes per product and order date."""
    first_non_null_sql = ", ".join(
        f"first({name} ORDER BY {ATTRIBUTES}) FILTER ({name} NOTNULL) AS {name}"
        for name in ATTRIBUTES.split(", ")
    )
    return f"""(
        SELECT product_id, order_date, {first_non_null_sql}, count(*) AS lines, count(DISTINCT [{ATTRIBUTES}]) AS variants
        FROM {lines_sql} GROUP BY product_id, order_date)"""


def _changes(lines_sql: str) -> str:
    return f"""(
        SELECT product_id, order_date, {ATTRIBUTES} FROM {resolved_daily_attributes(lines_sql)}
        QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM lag([{ATTRIBUTES}])
            OVER (PARTITION BY product_id ORDER BY order_date))"""


def versions(lines_sql: str) -> str:
    """Return SQL that derives the SCD2 product history from parsed lines, without surrogate keys."""
    return f"""(
        SELECT product_id, {ATTRIBUTES}, order_date AS start_date,
            lead(order_date) OVER next - 1 AS end_date, lead(order_date) OVER next ISNULL AS is_current
        FROM {_changes(lines_sql)} WINDOW next AS (PARTITION BY product_id ORDER BY order_date))"""


def customer_match_condition(left: str, right: str) -> str:
    """Return a null-safe SQL join condition on all six customer columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in CUSTOMER_COLUMNS_SQL.split(", ")
    )


_LINES = loadable_lines("order_feed")

CONFORM_COLUMNS = f"""
    SELECT order_id, order_date, ship_date, {CUSTOMER_COLUMNS_SQL}, product_id, {ATTRIBUTES}, {MEASURES},
        ship_mode, order_priority
    FROM order_feed"""

NORMALIZE_DATES = f"""
    SELECT order_id, product_id, f.order_date AS order_date_text, f.ship_date AS ship_date_text,
        {parse_date_sql("f.order_date")} AS order_date, {parse_date_sql("f.ship_date")} AS ship_date
    FROM order_feed f"""

COERCE_MEASURES = (
    f"SELECT order_id, product_id, {MEASURES} FROM {typed_lines('order_feed')}"
)

REJECTED_LINES = f"""
    SELECT order_id, order_date, customer_name, product_id,
        concat_ws(',',
            CASE WHEN order_id ISNULL THEN 'missing_order_id' END,
            CASE WHEN order_date ISNULL THEN 'missing_order_date'
                WHEN {parse_date_sql("order_date")} ISNULL THEN 'bad_order_date' END,
            CASE WHEN customer_name ISNULL THEN 'missing_customer_name' END,
            CASE WHEN product_id ISNULL THEN 'missing_product_id' END) AS reasons
    FROM order_feed WHERE reasons <> ''"""

DISTINCT_MEMBERS = f"SELECT DISTINCT {CUSTOMER_COLUMNS_SQL} FROM {_LINES}"

SURROGATE_KEYS = f"""
    SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id FROM {_LINES} GROUP BY order_id"""

DIM_CUSTOMER = f"SELECT row_number() OVER (ORDER BY {CUSTOMER_COLUMNS_SQL}) AS customer_key, * FROM ({DISTINCT_MEMBERS})"

DATE_SPINE = f"""
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT unnest([order_date, ship_date]) AS day FROM {_LINES})"""

DIM_DATE = f"""
    SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, day(full_date)::SMALLINT AS day,
        month(full_date)::SMALLINT AS month, monthname(full_date) AS month_name,
        quarter(full_date)::SMALLINT AS quarter, year(full_date)::SMALLINT AS year,
        (isodow(full_date) - 1)::SMALLINT AS weekday, dayname(full_date) AS weekday_name,
        isodow(full_date) > 5 AS is_weekend
    FROM ({DATE_SPINE})"""

RESOLVE_SAME_DAY = f"SELECT * FROM {resolved_daily_attributes(_LINES)}"

DETECT_CHANGES = f"SELECT * FROM {_changes(_LINES)}"

DIM_PRODUCT_SCD2 = f"""
    SELECT row_number() OVER (ORDER BY product_id, start_date) AS product_key, * FROM {versions(_LINES)}"""

FACT_ORDERS_WITHOUT_KEY = f"""
    SELECT order_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_key,
        strftime(ship_date, '%Y%m%d')::BIGINT AS ship_date_key, customer_key, product_key, {MEASURES},
        ship_mode, order_priority
    FROM {_LINES} l
    JOIN ({DIM_CUSTOMER}) c ON {customer_match_condition("l", "c")}
    ASOF JOIN ({DIM_PRODUCT_SCD2}) p ON l.product_id = p.product_id AND l.order_date >= p.start_date"""

DATE_KEY_LOOKUP = f"""
    SELECT arrival_id, order_date, ship_date,
        (SELECT date_key FROM wh_dim_date WHERE full_date = order_date) AS date_key,
        (SELECT date_key FROM wh_dim_date WHERE full_date = ship_date) AS ship_date_key
    FROM {typed_lines("feed_arrivals")}"""

CUSTOMER_KEY_LOOKUP = f"""
    SELECT arrival_id, {CUSTOMER_COLUMNS_SQL},
        (SELECT customer_key FROM wh_dim_customer c WHERE {customer_match_condition("a", "c")}) AS customer_key
    FROM feed_arrivals a"""

ASOF_PRODUCT_LOOKUP = f"""
    SELECT arrival_id, a.product_id, order_date, product_key, start_date, end_date,
        coalesce(end_date < order_date, false) AS expired
    FROM {typed_lines("feed_arrivals")} a
    LEFT JOIN stg_dim_product p ON a.product_id = p.product_id AND product_key NOTNULL AND start_date <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY arrival_id ORDER BY start_date DESC, product_key DESC, end_date DESC NULLS FIRST) = 1"""

ORDERS_AS_SOLD = """
    SELECT order_id, product_name, category, sales FROM wh_fact_orders JOIN wh_dim_product USING (product_key)"""

STAR_JOIN = f"""
    SELECT fact_key, order_id, full_date AS order_date,
        (SELECT s.full_date FROM wh_dim_date s WHERE s.date_key = ship_date_key) AS ship_date,
        year, quarter, month, {CUSTOMER_COLUMNS_SQL}, product_id, {ATTRIBUTES}, is_current, {MEASURES},
        ship_mode, order_priority
    FROM wh_fact_orders
    JOIN wh_dim_date USING (date_key)
    JOIN wh_dim_customer USING (customer_key)
    JOIN wh_dim_product USING (product_key)"""
