"""Independent DuckDB reference queries that the tests compare with the output of the load jobs."""

from tillhouse.plans import duckdb_sql as modelling
from tillhouse.plans.duckdb_sql import (
    ATTRIBUTES,
    CUSTOMER_COLUMNS_SQL,
    MEASURES,
    loadable_lines,
    customer_match_condition,
    resolved_daily_attributes,
)
from tillhouse.quality.duckdb_sql import repaired_history
from tillhouse.reports.duckdb_sql import DATED_LINES, PROFIT, SALES, cast_money
from tillhouse.schemas import BUSINESS_COLUMNS, WAREHOUSE_SCHEMAS
from tillhouse.sources.datasets import STORED_TABLES

_LOADABLE_ARRIVALS = loadable_lines("feed_arrivals")

WAREHOUSE_REBUILD = f"""
    WITH lines AS (FROM {loadable_lines("order_feed")}), versions AS ({modelling.DIM_PRODUCT_SCD2})
    SELECT * FROM (VALUES
        ('feed_rows', (SELECT count(*) FROM order_feed)),
        ('feed_columns', (SELECT count(*) FROM (DESCRIBE order_feed))),
        ('quarantined_rows', (SELECT count(*) FROM ({modelling.REJECTED_LINES}))),
        ('dim_date_rows', (SELECT count(*) FROM ({modelling.DATE_SPINE}))),
        ('dim_customer_rows', (SELECT count(*) FROM ({modelling.DISTINCT_MEMBERS}))),
        ('dim_product_scd2_rows', (SELECT count(*) FROM versions)),
        ('fact_orders_rows', (SELECT count(*) FROM lines)),
        ('products', (SELECT count(DISTINCT product_id) FROM lines)),
        ('extra_versions', (SELECT count(*) FROM versions WHERE NOT is_current))) figures(metric, value)"""


def _build_control_totals_sql(table: str) -> str:
    schema = WAREHOUSE_SCHEMAS[table]
    null_count_sql = " + ".join(f"count(*) - count({name})" for name in schema.names)
    string_columns_sql = ", ".join(
        field.name for field in schema if field.dataType.typeName() == "string"
    )
    sales_sql = "sum(sales)" if table == "fact_orders" else "NULL"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, {null_count_sql} AS null_values,
            coalesce(sum(length(concat({string_columns_sql}))), 0)::BIGINT AS text_length, {cast_money(sales_sql)} AS total_sales
        FROM {STORED_TABLES[table]}"""


JDBC_BULK_APPEND = " UNION ALL ".join(map(_build_control_totals_sql, WAREHOUSE_SCHEMAS))

CREATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {position} AS position, '{column.name}' AS column_name,
        '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) - count({column.name}) AS null_values
    FROM {STORED_TABLES[table]}"""
    for table, schema in WAREHOUSE_SCHEMAS.items()
    for position, column in enumerate(schema, start=1)
)

MERGE_CUSTOMER_DIMENSION = f"""
    SELECT *, false AS is_new FROM wh_dim_customer
    UNION ALL
    SELECT (SELECT coalesce(max(customer_key), 0) FROM wh_dim_customer) + row_number() OVER (ORDER BY {CUSTOMER_COLUMNS_SQL}),
        *, true
    FROM (SELECT DISTINCT {CUSTOMER_COLUMNS_SQL} FROM {_LOADABLE_ARRIVALS}) seen
    WHERE NOT EXISTS (FROM wh_dim_customer known WHERE {customer_match_condition("seen", "known")})"""

MERGE_PRODUCT_HISTORY = f"""
    WITH latest AS (
        SELECT DISTINCT ON (product_id) product_id, start_date AS stored_start, [{ATTRIBUTES}] AS stored_attributes
        FROM wh_dim_product ORDER BY start_date DESC),
    opened AS (
        SELECT * FROM {resolved_daily_attributes(_LOADABLE_ARRIVALS)} LEFT JOIN latest USING (product_id)
        WHERE stored_start ISNULL OR order_date > stored_start
        QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM coalesce(
            lag([{ATTRIBUTES}]) OVER (PARTITION BY product_id ORDER BY order_date), stored_attributes)),
    merged AS (
        SELECT *, false AS is_new FROM wh_dim_product
        UNION ALL
        SELECT (SELECT coalesce(max(product_key), 0) FROM wh_dim_product)
                + row_number() OVER (ORDER BY product_id, order_date),
            product_id, {ATTRIBUTES}, order_date, NULL, true, true
        FROM opened)
    SELECT product_key, product_id, {ATTRIBUTES}, start_date, coalesce(successor - 1, end_date) AS end_date,
        is_current AND successor ISNULL AS is_current,
        CASE WHEN is_new THEN 'inserted' WHEN successor NOTNULL THEN 'closed' ELSE 'unchanged' END AS action
    FROM (
        SELECT *, lead(if(is_new, start_date, NULL)) OVER (PARTITION BY product_id ORDER BY start_date) AS successor
        FROM merged)"""

APPENDED_FACTS_WITHOUT_KEY = f"""
    SELECT arrival_id, order_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_key,
        strftime(ship_date, '%Y%m%d')::BIGINT AS ship_date_key, customer_key, product_key, {MEASURES},
        ship_mode, order_priority
    FROM {_LOADABLE_ARRIVALS} l
    JOIN ({MERGE_CUSTOMER_DIMENSION}) c ON {customer_match_condition("l", "c")}
    ASOF JOIN ({MERGE_PRODUCT_HISTORY}) p ON l.product_id = p.product_id AND l.order_date >= p.start_date"""

RESTATE_FACT_VERSIONS = f"""
    SELECT fact_key, sold.product_id, full_date AS order_date, sold.product_key AS old_product_key,
        merged.product_key AS new_product_key, merged.start_date AS new_start_date
    FROM (FROM {DATED_LINES} JOIN wh_dim_product USING (product_key)) sold
    ASOF JOIN ({MERGE_PRODUCT_HISTORY}) merged
        ON sold.product_id = merged.product_id AND full_date >= merged.start_date
    WHERE sold.product_key <> merged.product_key"""

UPSERT_MONTHLY_SUMMARY = f"""
    SELECT year::SMALLINT AS year, month::SMALLINT AS month, market, count(*) AS lines, {SALES}, {PROFIT},
        CASE WHEN bool_and(arrived) THEN 'inserted' WHEN bool_or(arrived) THEN 'updated' ELSE 'unchanged' END
            AS action
    FROM (
        SELECT year, month, market, sales, profit, false AS arrived
        FROM {DATED_LINES} JOIN wh_dim_customer USING (customer_key)
        UNION ALL
        SELECT year(order_date), month(order_date), market, sales, profit, true FROM {_LOADABLE_ARRIVALS})
    GROUP BY ALL"""

REMOVE_DUPLICATE_LINES = """
    SELECT min(fact_key) AS fact_key, * EXCLUDE (fact_key), count(*) AS copies FROM wh_fact_orders GROUP BY ALL"""

BACKFILLED_FACTS_WITHOUT_KEY = f"""
    WITH lines AS (FROM {loadable_lines("order_feed")}),
    customers AS ({MERGE_CUSTOMER_DIMENSION.replace("feed_arrivals", "order_feed")}),
    firsts AS (SELECT DISTINCT ON (product_id) * FROM wh_dim_product ORDER BY start_date),
    older AS (
        FROM lines WHERE NOT EXISTS (FROM firsts WHERE product_id = lines.product_id AND start_date <= order_date)),
    timeline AS (
        SELECT product_id, {ATTRIBUTES}, order_date AS start_date, NULL AS stored_key FROM {resolved_daily_attributes("older")}
        QUALIFY [{ATTRIBUTES}] IS DISTINCT FROM lag([{ATTRIBUTES}]) OVER (PARTITION BY product_id ORDER BY order_date)
        UNION ALL SELECT product_id, {ATTRIBUTES}, start_date, product_key FROM firsts),
    early AS (
        SELECT *, lead(start_date) OVER days - 1 AS end_date,
            if([{ATTRIBUTES}] IS DISTINCT FROM lead([{ATTRIBUTES}]) OVER days, NULL, lead(stored_key) OVER days)
                AS moves
        FROM timeline WINDOW days AS (PARTITION BY product_id ORDER BY start_date) QUALIFY stored_key ISNULL),
    products AS (
        SELECT product_key, old.product_id, old.product_name, coalesce(early.start_date, old.start_date) AS start_date,
            old.end_date, is_current
        FROM wh_dim_product old LEFT JOIN early ON moves = product_key
        UNION ALL
        SELECT (SELECT coalesce(max(product_key), 0) FROM wh_dim_product)
                + row_number() OVER (ORDER BY product_id, start_date),
            product_id, product_name, start_date, end_date, end_date ISNULL
        FROM early WHERE moves ISNULL)
    SELECT order_id, strftime(order_date, '%Y%m%d')::BIGINT AS date_key,
        strftime(ship_date, '%Y%m%d')::BIGINT AS ship_date_key, customer_key, product_key, {MEASURES}, ship_mode,
        order_priority, products.* EXCLUDE (product_key)
    FROM lines JOIN customers ON {customer_match_condition("lines", "customers")}
    ASOF JOIN products ON lines.product_id = products.product_id AND order_date >= start_date"""


def _build_unique_key_rows_sql(table: str, key: str) -> str:
    return f"(FROM (SELECT DISTINCT * FROM {table}) QUALIFY count({key}) OVER (PARTITION BY {key}) = 1)"


REPAIRED_FACTS_WITHOUT_KEY = f"""
    WITH days AS (
        SELECT strftime(unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)), '%Y%m%d')::BIGINT
        FROM stg_dim_date),
    customers AS (
        SELECT customer_key, min(customer_key) OVER (PARTITION BY {CUSTOMER_COLUMNS_SQL}) AS surviving_key
        FROM {_build_unique_key_rows_sql("stg_dim_customer", "customer_key")} WHERE customer_name NOTNULL),
    products AS ({repaired_history(_build_unique_key_rows_sql("stg_dim_product", "product_key"))}),
    rekeyed AS (
        SELECT fact.* REPLACE (
            if(date_key IN (FROM days), date_key, NULL) AS date_key,
            if(ship_date_key IN (FROM days), ship_date_key, NULL) AS ship_date_key,
            customers.surviving_key AS customer_key, products.surviving_key AS product_key)
        FROM stg_fact_orders fact LEFT JOIN customers USING (customer_key) LEFT JOIN products USING (product_key))
    SELECT fact_key AS staged_fact_key, * EXCLUDE (fact_key),
        CASE WHEN order_id ISNULL OR date_key ISNULL OR customer_key ISNULL OR product_key ISNULL THEN 'quarantined'
            WHEN row_number() OVER (PARTITION BY {", ".join(BUSINESS_COLUMNS)} ORDER BY fact_key) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS status
    FROM rekeyed"""
