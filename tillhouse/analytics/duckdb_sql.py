"""What the exact analyses return, stated independently in DuckDB SQL. The tests compare the two."""

from tillhouse.reports.duckdb_sql import (
    DATED_LINES,
    ORDERS,
    PRODUCT_LINES,
    PROFIT,
    SALES,
    STAR_LINES,
    cast_money,
    percent,
)

_LATEST_VERSIONS = """(
    SELECT DISTINCT ON (product_id) product_id, product_name AS latest_name, category AS current_category
    FROM wh_dim_product ORDER BY start_date DESC)"""

CATEGORY_RESTATEMENT = f"""
    SELECT category AS sold_category, current_category, count(*) AS lines,
        count(DISTINCT product_id) AS products, {SALES}, {PROFIT}
    FROM {PRODUCT_LINES} JOIN {_LATEST_VERSIONS} USING (product_id) GROUP BY ALL"""

PRODUCT_LIFETIME_RANKING = f"""
    SELECT *, row_number() OVER best AS sales_rank,
        {percent("sum(sales) OVER best", "sum(sales) OVER ()")} AS cumulative_share_pct
    FROM (
        SELECT product_id, latest_name AS product_name, {cast_money("coalesce(sum(sales), 0)")} AS sales,
            {cast_money("coalesce(sum(sales) FILTER (NOT is_current), 0)")} AS expired_sales
        FROM {PRODUCT_LINES} JOIN {_LATEST_VERSIONS} USING (product_id) GROUP BY ALL)
    WINDOW best AS (ORDER BY sales DESC, product_id)"""

TOP_PRODUCTS_PER_MARKET = f"""
    SELECT year, market,
        (row_number() OVER (PARTITION BY year, market ORDER BY sales DESC, product_id))::INTEGER AS sales_rank,
        product_id, sales, profit
    FROM (SELECT year, market, product_id, {SALES}, {PROFIT} FROM {STAR_LINES} GROUP BY ALL)
    WHERE sales NOTNULL QUALIFY sales_rank <= 10"""

VERSION_CHANGE_IMPACT = f"""
    WITH changes AS (
        SELECT product_key, product_id, start_date FROM wh_dim_product
        QUALIFY start_date > min(start_date) OVER (PARTITION BY product_id)),
    nearby AS (
        SELECT changes.*, sales, full_date < start_date AS is_before
        FROM changes
        LEFT JOIN (SELECT product_id, full_date, sales FROM {PRODUCT_LINES} JOIN wh_dim_date USING (date_key)) sold
            ON sold.product_id = changes.product_id AND full_date - start_date BETWEEN -30 AND 29)
    SELECT product_key, product_id, start_date,
        count(*) FILTER (is_before) AS lines_before,
        {cast_money("coalesce(sum(sales) FILTER (is_before), 0)")} AS sales_before,
        count(*) FILTER (NOT is_before) AS lines_after,
        {cast_money("coalesce(sum(sales) FILTER (NOT is_before), 0)")} AS sales_after
    FROM nearby GROUP BY ALL"""

SALES_CUBE = f"""
    SELECT grouping(year, market, segment, category)::INTEGER AS rolled_up, year, market, segment, category,
        count(*) AS lines, {SALES}, {PROFIT}, {ORDERS}
    FROM {STAR_LINES} GROUP BY CUBE (year, market, segment, category) HAVING count(*) > 0"""

YEAR_OVER_YEAR_GROWTH = f"""
    WITH months AS (
        SELECT category, year, month, {SALES} FROM {PRODUCT_LINES} JOIN wh_dim_date USING (date_key) GROUP BY ALL)
    SELECT this.*, prior.sales AS prior_year_sales,
        {percent("this.sales - prior.sales", "prior.sales")} AS growth_pct,
        {cast_money("sum(this.sales) OVER (PARTITION BY this.category, this.year ORDER BY this.month)")}
            AS year_to_date_sales
    FROM months this
    LEFT JOIN months prior
        ON prior.category IS NOT DISTINCT FROM this.category AND prior.month = this.month
        AND prior.year = this.year - 1"""

ORDER_TOTALS = f"""
    SELECT order_id, count(*) AS lines, count(DISTINCT customer_key) AS customers,
        min(full_date) AS first_order_date, max(full_date) AS last_order_date, {SALES}, {PROFIT},
        {cast_money("sum(shipping_cost)")} AS shipping_cost, sum(quantity)::BIGINT AS units,
        count(DISTINCT (customer_key, full_date)) > 1 AS id_reused
    FROM {DATED_LINES} GROUP BY order_id"""

_LEAD_TIME_QUANTILE_EXPRS = ", ".join(
    f"known[({share} * len(known) + 99) // 100]::INTEGER AS {name}"
    for name, share in {
        "p50_days": 50,
        "p90_days": 90,
        "p99_days": 99,
        "max_days": 100,
    }.items()
)

SHIPPING_LEAD_TIMES = f"""
    WITH timed AS (
        SELECT *, (SELECT s.full_date FROM wh_dim_date s WHERE s.date_key = ship_date_key) - full_date AS lead_time
        FROM {DATED_LINES})
    SELECT * EXCLUDE (known), {_LEAD_TIME_QUANTILE_EXPRS}
    FROM (
        SELECT ship_mode, order_priority, count(*) AS lines, count(*) - count(lead_time) AS undated_lines,
            count(*) FILTER (lead_time < 0) AS early_lines,
            list(lead_time ORDER BY lead_time) FILTER (lead_time >= 0) AS known
        FROM timed GROUP BY ALL)"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT customer_key, date_trunc('month', min(full_date))::DATE AS cohort_month
            FROM {DATED_LINES} GROUP BY customer_key))
    SELECT cohort_month, date_diff('month', cohort_month, full_date)::INTEGER AS months_since, cohort_size,
        count(DISTINCT customer_key) AS active_customers,
        {percent("count(DISTINCT customer_key)", "cohort_size")} AS retention_pct, {SALES}
    FROM {DATED_LINES} JOIN cohorts USING (customer_key) GROUP BY 1, 2, 3"""

DISCOUNT_MARGIN_FIT = f"""
    SELECT *, CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
    FROM (
        SELECT category, sub_category, count(*) AS lines,
            if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
            if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL) AS intercept
        FROM {PRODUCT_LINES} WHERE sales > 0 AND profit NOTNULL AND discount NOTNULL GROUP BY ALL)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS all_orders
        FROM (SELECT DISTINCT order_id, product_id FROM {PRODUCT_LINES}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b, count(*) * a.all_orders / (a.orders * b.orders) AS lift
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, orders_a, orders_b, a.all_orders HAVING count(*) >= 3"""

FREQUENT_SUBCATEGORY_SETS = f"""
    WITH RECURSIVE contents AS (
        SELECT *, count(DISTINCT order_id) OVER () AS all_orders
        FROM (SELECT DISTINCT order_id, sub_category FROM {PRODUCT_LINES} WHERE sub_category NOTNULL)),
    grown AS (
        SELECT DISTINCT order_id, all_orders, []::TEXT[] AS members FROM contents
        UNION ALL
        SELECT order_id, all_orders, list_append(members, sub_category)
        FROM grown JOIN contents USING (order_id, all_orders)
        WHERE len(members) = 0 OR sub_category > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, sub_category) >= greatest(2, all_orders / 200))
    SELECT array_to_string(members, '|') AS sub_categories, len(members)::INTEGER AS set_size, count(*) AS orders,
        count(*) / all_orders AS support
    FROM grown WHERE len(members) > 0 GROUP BY members, all_orders"""

PRODUCT_LINEAGE = """
    WITH RECURSIVE related(product_id, relative) AS (
        SELECT DISTINCT product_id, product_id FROM wh_dim_product
        UNION
        SELECT related.product_id, namesake.product_id
        FROM related
        JOIN wh_dim_product named ON named.product_id = related.relative
        JOIN wh_dim_product namesake ON namesake.product_name = named.product_name)
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM related GROUP BY product_id"""

HEAVY_HITTER_PRODUCTS = """
    SELECT product_id, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM order_feed WHERE product_id NOTNULL GROUP BY product_id QUALIFY approx_lines * 500 >= total_lines"""
