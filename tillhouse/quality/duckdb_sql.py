"""What the checks and audits return, stated independently in DuckDB SQL. The tests compare the two."""

from tillhouse.plans.duckdb_sql import (
    ASOF_PRODUCT_LOOKUP,
    ATTRIBUTES,
    CUSTOMER_COLUMNS_SQL,
    MEASURES,
    typed_lines,
)

_DIMENSIONS = {
    "customer_key": "stg_dim_customer",
    "product_key": "stg_dim_product",
    "date_key": "stg_dim_date",
}


def _orphans(key: str) -> str:
    return f"stg_fact_orders f WHERE NOT EXISTS (FROM {_DIMENSIONS[key]} d WHERE d.{key} = f.{key})"


CHECK_DUPLICATE_LINES = """
    SELECT count(*) AS violations
    FROM (SELECT * EXCLUDE (fact_key), count(*) AS copies FROM stg_fact_orders GROUP BY ALL) WHERE copies > 1"""

CHECK_SCD2_VALIDITY = """
    SELECT count(*) AS violations FROM stg_dim_product
    WHERE start_date ISNULL OR end_date < start_date OR is_current = (end_date NOTNULL)"""

CHECK_ORPHAN_CUSTOMERS = (
    f"SELECT count(*) AS violations FROM {_orphans('customer_key')}"
)
CHECK_ORPHAN_PRODUCTS = f"SELECT count(*) AS violations FROM {_orphans('product_key')}"
CHECK_ORPHAN_DATES = f"SELECT count(*) AS violations FROM {_orphans('date_key')}"

QUALITY_REPORT = f"""
    SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status, max(violations) OVER () = 0 AS all_passed
    FROM (VALUES
        ('No duplicate order line items', ({CHECK_DUPLICATE_LINES})),
        ('SCD2 date validity (start/end/is_current coherence)', ({CHECK_SCD2_VALIDITY})),
        ('No orphaned customer_key in fact_orders', ({CHECK_ORPHAN_CUSTOMERS})),
        ('No orphaned product_key in fact_orders', ({CHECK_ORPHAN_PRODUCTS})),
        ('No orphaned date_key in fact_orders', ({CHECK_ORPHAN_DATES}))) checks(check_name, violations)"""


def _not_null(table: str, columns: str) -> list[str]:
    return [
        f"('{table}', 'not_null', '{name}', (SELECT count(*) - count({name}) FROM {table}))"
        for name in columns.split(", ")
    ]


def _unique(table: str, columns: str) -> str:
    complete = " AND ".join(f"{name} NOTNULL" for name in columns.split(", "))
    repeated = (
        f"SELECT 1 FROM {table} WHERE {complete} GROUP BY {columns} HAVING count(*) > 1"
    )
    return f"('{table}', 'unique', '{columns.replace(' ', '')}', (SELECT count(*) FROM ({repeated})))"


def _foreign_key(key: str, target_key: str) -> str:
    known = (
        f"SELECT {target_key} FROM {_DIMENSIONS[target_key]} WHERE {target_key} NOTNULL"
    )
    dangling = f"SELECT count({key}) FROM stg_fact_orders WHERE {key} NOT IN ({known})"
    return f"('stg_fact_orders', 'foreign_key', '{key}', ({dangling}))"


_RULES = [
    *_not_null("stg_dim_date", "date_key, full_date"),
    _unique("stg_dim_date", "date_key"),
    _unique("stg_dim_date", "full_date"),
    *_not_null("stg_dim_customer", "customer_key, customer_name"),
    _unique("stg_dim_customer", "customer_key"),
    _unique("stg_dim_customer", CUSTOMER_COLUMNS_SQL),
    *_not_null("stg_dim_product", "product_key, product_id, start_date, is_current"),
    _unique("stg_dim_product", "product_key"),
    _unique("stg_dim_product", "product_id, start_date"),
    *_not_null(
        "stg_fact_orders", "fact_key, order_id, date_key, customer_key, product_key"
    ),
    _unique("stg_fact_orders", "fact_key"),
    _foreign_key("date_key", "date_key"),
    _foreign_key("ship_date_key", "date_key"),
    _foreign_key("customer_key", "customer_key"),
    _foreign_key("product_key", "product_key"),
]

CHECK_CONSTRAINTS = f"SELECT * FROM (VALUES {', '.join(_RULES)}) rules(table_name, rule, column_names, violations)"

ORPHAN_ROWS = " UNION ALL ".join(
    f"SELECT '{key}' AS key_name, {key} AS key_value, fact_key, order_id, sales FROM {_orphans(key)}"
    for key in _DIMENSIONS
)

REPEATED_ORDER_PRODUCTS = f"""
    SELECT order_id, product_key, count(*) AS lines,
        count(DISTINCT (date_key, ship_date_key, customer_key, {MEASURES}, ship_mode, order_priority))
            AS distinct_lines,
        lines > distinct_lines AS has_duplicates
    FROM stg_fact_orders WHERE order_id NOTNULL AND product_key NOTNULL
    GROUP BY order_id, product_key HAVING lines > 1"""


def _unparsed(table: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, lines, missing, unparsed - missing AS malformed, unparsed
        FROM (
            SELECT count(*) AS lines, count(*) - count({name}) AS missing,
                (SELECT count(*) FROM {typed_lines(table)} WHERE {name} ISNULL) AS unparsed
            FROM {table})"""
        for name in columns.split(", ")
    )


AUDIT_UNPARSED_VALUES = _unparsed("order_feed", f"order_date, ship_date, {MEASURES}")
AUDIT_UNPARSED_DATES = _unparsed("feed_arrivals", "order_date, ship_date")

AUDIT_ASOF_MATCHES = f"""
    SELECT count(*) AS lines, count(*) FILTER (expired) AS expired, count(*) - count(product_key) AS unmatched
    FROM ({ASOF_PRODUCT_LOOKUP})"""

AUDIT_VERSION_CONTINUITY = """
    SELECT product_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (next_start > end_date + 1) AS gap_count,
        count(next_start) FILTER (end_date ISNULL OR end_date >= next_start) AS overlap_count
    FROM (
        SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date, end_date) AS next_start
        FROM stg_dim_product WHERE product_id NOTNULL AND start_date NOTNULL)
    GROUP BY product_id HAVING gap_count + overlap_count > 0 OR current_versions <> 1"""

AUDIT_FACT_VERSIONS = """
    SELECT fact_key, order_id, product_key, order_date, sales
    FROM stg_fact_orders f
    JOIN (SELECT date_key, min(full_date) AS order_date FROM stg_dim_date GROUP BY date_key) USING (date_key)
    WHERE order_date NOTNULL
        AND product_key IN (SELECT product_key FROM stg_dim_product)
        AND NOT EXISTS (
            FROM stg_dim_product p
            WHERE p.product_key = f.product_key AND order_date BETWEEN start_date AND coalesce(end_date, order_date))"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in f"product_id, {ATTRIBUTES}, start_date, end_date, is_current".split(
        ", "
    )
)

PRODUCT_DIMENSION_DIFF = f"""
    WITH staged AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS variants
        FROM (SELECT DISTINCT * FROM stg_dim_product WHERE product_key NOTNULL)),
    compared AS (
        SELECT coalesce(w.product_key, s.product_key) AS product_key, concat_ws(',', {_CHANGED_COLUMNS}) AS listed,
            CASE WHEN w.product_key ISNULL THEN 'added' WHEN s.product_key ISNULL THEN 'removed'
                WHEN variants > 1 THEN 'ambiguous' WHEN listed <> '' THEN 'changed' END AS change_type
        FROM wh_dim_product w FULL JOIN staged s ON w.product_key = s.product_key)
    SELECT DISTINCT product_key, change_type, if(change_type = 'changed', listed, NULL) AS changed_columns
    FROM compared WHERE change_type NOTNULL"""

LOAD_SUMMARY = """
    SELECT * FROM (VALUES
        ('dim_date_rows', (SELECT count(*) FROM wh_dim_date)),
        ('dim_customer_rows', (SELECT count(*) FROM wh_dim_customer)),
        ('dim_product_scd2_rows', (SELECT count(*) FROM wh_dim_product)),
        ('fact_orders_rows', (SELECT count(*) FROM wh_fact_orders)),
        ('products', (SELECT count(DISTINCT product_id) FROM wh_dim_product)),
        ('extra_versions', (SELECT count(*) - count(DISTINCT product_id) FROM wh_dim_product)))
        figures(metric, value)"""

AUDIT_RESENT_FILES = """
    SELECT file_name, min(file_name) OVER same AS original_name, count(*) OVER same AS copies
    FROM feed_files WINDOW same AS (PARTITION BY content) QUALIFY file_name <> original_name"""


def repaired_history(products: str) -> str:
    """SQL for every row of a product dimension with the outcome of its repair."""
    return f"""
    WITH faulted AS (
        SELECT *, nullif(concat_ws(',', if(product_key ISNULL, 'missing_product_key', NULL),
            if(product_id ISNULL, 'missing_product_id', NULL), if(start_date ISNULL, 'missing_start_date', NULL)), '')
            AS fault
        FROM {products}),
    ranked AS (
        SELECT *, row_number() OVER rivals AS place, first(product_key) OVER rivals AS best_key
        FROM faulted WINDOW rivals AS (
            PARTITION BY fault, product_id, start_date
            ORDER BY (product_key, end_date, is_current, product_name, category, sub_category) DESC)),
    judged AS (
        SELECT *, lead(start_date) OVER (PARTITION BY fault, place, product_id ORDER BY start_date) - 1 AS last_day,
            CASE WHEN fault NOTNULL THEN 'unrepairable' WHEN place > 1 THEN 'superseded'
                WHEN (end_date, is_current) IS DISTINCT FROM (last_day, last_day ISNULL) THEN 'repaired'
                ELSE 'kept' END AS status
        FROM ranked)
    SELECT product_key, product_id, product_name, category, sub_category, start_date,
        if(status = 'repaired', last_day, end_date) AS end_date,
        if(status = 'repaired', last_day ISNULL, is_current) AS is_current, status,
        coalesce(fault, if(place > 1, 'same_start_date', NULL)) AS reason,
        if(fault ISNULL, best_key, NULL) AS surviving_key
    FROM judged"""


REPAIR_PRODUCT_HISTORY = repaired_history("stg_dim_product")
