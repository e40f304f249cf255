"""Independent DuckDB SQL reference queries, used in tests to verify the final output of the streaming jobs."""

from tillhouse.plans.duckdb_sql import (
    LOADABLE_PREDICATE,
    loadable_lines,
    customer_match_condition,
    typed_lines,
    versions,
)
from tillhouse.reports.duckdb_sql import PROFIT, SALES

DISTINCT_LINES_WITHOUT_ID = (
    "SELECT DISTINCT * EXCLUDE (arrival_id, received_at) FROM feed_arrivals"
)

STREAM_KEY_LOOKUP = f"""
    SELECT arrival_id, order_id, order_date, customer_key, product_key,
        CASE WHEN product_key NOTNULL THEN [a.product_name, a.category, a.sub_category]
            IS DISTINCT FROM [p.product_name, p.category, p.sub_category] END AS attributes_differ
    FROM {typed_lines("feed_arrivals")} a
    LEFT JOIN wh_dim_customer c ON {customer_match_condition("a", "c")}
    LEFT JOIN wh_dim_product p ON a.product_id = p.product_id AND p.start_date <= a.order_date
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY start_date DESC) = 1"""

STREAM_PRODUCT_HISTORY = f"SELECT * FROM {versions(loadable_lines('feed_arrivals'))}"

STREAM_DAILY_SALES = f"""
    SELECT order_date, market, count(*) AS lines, {SALES}, {PROFIT}
    FROM {loadable_lines("feed_arrivals")} GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
    SELECT date_trunc('hour', utc) AS hour_start, count(*) AS lines,
        count(*) - count(order_date) AS unparsed_order_dates, count(*) - count(ship_date) AS unparsed_ship_dates,
        count(*) FILTER (NOT ({LOADABLE_PREDICATE})) AS unloadable_lines,
        max(utc::DATE - order_date)::INTEGER AS max_delay_days
    FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS utc FROM {typed_lines("feed_arrivals")})
    GROUP BY ALL"""
