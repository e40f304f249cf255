"""What the reports return, stated independently in DuckDB SQL. The tests compare the two."""

from tillhouse.plans.duckdb_sql import ATTRIBUTES

DATED_LINES = "wh_fact_orders JOIN wh_dim_date USING (date_key)"
CUSTOMER_LINES = "wh_fact_orders JOIN wh_dim_customer USING (customer_key)"
PRODUCT_LINES = "wh_fact_orders JOIN wh_dim_product USING (product_key)"
STAR_LINES = f"{DATED_LINES} JOIN wh_dim_customer USING (customer_key) JOIN wh_dim_product USING (product_key)"
_CURRENT_LINES = f"{PRODUCT_LINES} WHERE is_current"


def cast_money(total: str) -> str:
    """SQL that gives a total the type of all sums of money."""
    return f"({total})::DECIMAL(22, 4)"


def percent(part: str, whole: str) -> str:
    """SQL for an unrounded percentage."""
    return f"(100 * ({part}))::DOUBLE / nullif({whole}, 0)::DOUBLE"


def _rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """DuckDB divides decimals in floating point, so the rounding is done in integers."""
    top = f"(({numerator}) * 10000)::HUGEINT"
    bottom = f"(nullif({denominator}, 0) * 10000)::HUGEINT"
    steps = f"(2 * {10**places} * abs({top}) + abs({bottom})) // (2 * abs({bottom}))"
    return f"((sign({top}) * sign({bottom}) * ({steps}))::BIGINT * {10**-places})::DECIMAL(18, {places})"


SALES = f"{cast_money('sum(sales)')} AS sales"
PROFIT = f"{cast_money('sum(profit)')} AS profit"
ORDERS = "count(DISTINCT order_id) AS orders"
_CUSTOMERS = "count(DISTINCT customer_key) AS customers"
_MARGIN = f"{percent('sum(profit)', 'sum(sales)')} AS margin_pct"
_PERFORMANCE = f"{SALES}, {PROFIT}, sum(quantity)::BIGINT AS units, {_MARGIN}"

_TOTAL_SALES = f"{cast_money('sum(sales)')} AS total_sales"
_TOTAL_PROFIT = f"{cast_money('sum(profit)')} AS total_profit"
_TOTAL_SHIPPING = f"{cast_money('sum(shipping_cost)')} AS total_shipping_cost"
_TOTAL_ORDERS = "count(DISTINCT order_id) AS total_orders"
_UNITS_SOLD = "sum(quantity)::BIGINT AS units_sold"
_ROUNDED_MARGIN = (
    f"{_rounded_ratio('100 * sum(profit)', 'sum(sales)')} AS profit_margin_pct"
)
_MEAN_DISCOUNT = (
    f"{_rounded_ratio('100 * sum(discount)', 'count(discount)')} AS avg_discount_pct"
)

YEARLY_PERFORMANCE = f"""
    SELECT year, {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_ROUNDED_MARGIN}, {_TOTAL_ORDERS}
    FROM {DATED_LINES} GROUP BY ALL ORDER BY year"""

TOP_PRODUCTS = f"""
    SELECT {ATTRIBUTES}, {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_UNITS_SOLD}, {_ROUNDED_MARGIN}
    FROM {_CURRENT_LINES} GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, {ATTRIBUTES} LIMIT 10"""

CATEGORY_BREAKDOWN = f"""
    SELECT category, sub_category, {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_UNITS_SOLD}, {_MEAN_DISCOUNT},
        {_ROUNDED_MARGIN}
    FROM {_CURRENT_LINES} GROUP BY ALL ORDER BY category, total_sales DESC NULLS FIRST, sub_category"""

CHANGED_VERSIONS = """
    SELECT * FROM wh_dim_product one
    WHERE EXISTS (
        FROM wh_dim_product other WHERE other.product_id = one.product_id AND other.product_key <> one.product_key)"""

CHANGED_PRODUCT_HISTORY = f"""
    SELECT * EXCLUDE (product_key), count(*) OVER (PARTITION BY product_id) AS version_count
    FROM ({CHANGED_VERSIONS}) ORDER BY product_id, start_date"""

SEGMENT_PERFORMANCE = f"""
    SELECT segment, count(DISTINCT customer_key) AS customer_count, {_TOTAL_ORDERS}, {_TOTAL_SALES},
        {_TOTAL_PROFIT}, {_MEAN_DISCOUNT}, {_ROUNDED_MARGIN},
        {_rounded_ratio("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY total_sales DESC NULLS FIRST, segment"""

MONTHLY_TREND = f"""
    SELECT *, {cast_money("total_sales - lag(total_sales) OVER (ORDER BY year, month, month_name)")} AS mom_sales_change
    FROM (
        SELECT year, month, month_name, {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_TOTAL_ORDERS}
        FROM {DATED_LINES} GROUP BY ALL)
    ORDER BY year, month, month_name"""

TOP_CUSTOMERS = f"""
    SELECT customer_name, segment, state, market, region, {_TOTAL_ORDERS}, {_TOTAL_SALES}, {_TOTAL_PROFIT},
        {_ROUNDED_MARGIN}
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY total_profit DESC NULLS FIRST, 1, 2, 3, 4, 5 LIMIT 10"""

MARKET_REGION_MARGIN = f"""
    SELECT market, region, {_TOTAL_ORDERS}, {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_TOTAL_SHIPPING}, {_MEAN_DISCOUNT},
        {_ROUNDED_MARGIN}
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY profit_margin_pct DESC NULLS FIRST, market, region"""

SHIP_MODE_ANALYSIS = f"""
    SELECT ship_mode, {_TOTAL_ORDERS}, {_TOTAL_SALES}, {_TOTAL_SHIPPING},
        {_rounded_ratio("100 * sum(shipping_cost)", "sum(sales)")} AS shipping_cost_pct_of_sales, {_TOTAL_PROFIT},
        {_rounded_ratio("sum(shipping_cost)", "count(shipping_cost)")} AS avg_shipping_cost_per_order,
        {_rounded_ratio("sum(lead_time)", "count(lead_time)", places=1)} AS avg_days_to_ship
    FROM (
        SELECT *, (SELECT s.full_date FROM wh_dim_date s WHERE s.date_key = ship_date_key) - full_date AS lead_time
        FROM {DATED_LINES})
    GROUP BY ALL ORDER BY total_orders DESC, ship_mode"""

LOSS_MAKING_PRODUCTS = f"""
    SELECT {ATTRIBUTES}, {_TOTAL_ORDERS}, {_TOTAL_SALES}, {_UNITS_SOLD}, {_MEAN_DISCOUNT}, {_TOTAL_PROFIT}
    FROM {_CURRENT_LINES} GROUP BY ALL HAVING total_profit < 0 ORDER BY total_profit, {ATTRIBUTES}"""

_REPORTS = {
    "yearly_performance": YEARLY_PERFORMANCE,
    "top_products": TOP_PRODUCTS,
    "category_breakdown": CATEGORY_BREAKDOWN,
    "changed_product_history": f"SELECT NULL::DECIMAL AS total_sales FROM ({CHANGED_PRODUCT_HISTORY})",
    "segment_performance": SEGMENT_PERFORMANCE,
    "monthly_trend": MONTHLY_TREND,
    "top_customers": TOP_CUSTOMERS,
    "market_region_margin": MARKET_REGION_MARGIN,
    "ship_mode_analysis": SHIP_MODE_ANALYSIS,
    "loss_making_products": LOSS_MAKING_PRODUCTS,
}

REPORT_PACK_EXPORT = " UNION ALL ".join(
    f"""SELECT {number} AS report_number, '{name}' AS report_name, count(*) AS row_count,
        {cast_money("sum(total_sales)")} AS total_sales FROM ({report})"""
    for number, (name, report) in enumerate(_REPORTS.items(), start=1)
)

BEST_MARKETS_OF_PRODUCT = f"""
    SELECT year, market, {SALES}, {PROFIT}, {ORDERS} FROM {STAR_LINES} WHERE product_id = 'STA-PA-0000000001'
    GROUP BY ALL ORDER BY 3 DESC NULLS FIRST, year, market LIMIT 15"""

KPI_OVERVIEW = f"""
    SELECT {_TOTAL_SALES}, {_TOTAL_PROFIT}, {_TOTAL_ORDERS}, {_MARGIN}, {_CUSTOMERS} FROM wh_fact_orders"""

YEARLY_TREND = (
    f"SELECT year, {SALES}, {PROFIT} FROM {DATED_LINES} GROUP BY ALL ORDER BY year"
)

QUARTERLY_SALES = f"SELECT year, quarter, {SALES} FROM {DATED_LINES} GROUP BY ALL ORDER BY year, quarter"

QUARTERLY_PIVOT = f"""
    PIVOT (SELECT year, 'q' || quarter AS quarter, sales FROM ({QUARTERLY_SALES}))
    ON quarter IN ('q1', 'q2', 'q3', 'q4') USING first(sales) ORDER BY year"""

MONTHLY_SEASONALITY = (
    f"SELECT month_name, month, {SALES} FROM {DATED_LINES} GROUP BY ALL ORDER BY month"
)

MARKET_SALES = f"SELECT market, {SALES} FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, market"

MARKET_SHARE = f"""
    SELECT *, {percent("sales", "sum(sales) OVER ()")} AS share_pct
    FROM ({MARKET_SALES}) ORDER BY sales DESC NULLS FIRST, market"""

SHIP_MODE_MIX = f"SELECT ship_mode, {ORDERS}, {SALES} FROM wh_fact_orders GROUP BY ALL ORDER BY 2 DESC, ship_mode"


def _dashboard_sql(columns: str, datasets: dict[str, str]) -> str:
    rows = " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS dataset, * FROM ({sql})" for name, sql in datasets.items()
    )
    return f"SELECT dataset, {columns} FROM ({rows})"


OVERVIEW_PAGE = _dashboard_sql(
    "label, sales, profit, orders, customers, margin_pct",
    {
        "kpi_overview": f"SELECT {SALES}, {PROFIT}, {ORDERS}, {_CUSTOMERS}, {_MARGIN} FROM wh_fact_orders",
        "yearly_trend": f"SELECT year::TEXT AS label, * FROM ({YEARLY_TREND})",
        "quarterly_sales": f"SELECT year || '-Q' || quarter AS label, * FROM ({QUARTERLY_SALES})",
        "monthly_seasonality": f"SELECT month_name AS label, * FROM ({MONTHLY_SEASONALITY})",
        "market_sales": f"SELECT market AS label, * FROM ({MARKET_SALES})",
        "ship_mode_mix": f"SELECT ship_mode AS label, * FROM ({SHIP_MODE_MIX})",
    },
)

TOP_N_PRODUCTS = f"""
    SELECT {ATTRIBUTES}, {_PERFORMANCE}
    FROM {_CURRENT_LINES} GROUP BY ALL ORDER BY 4 DESC NULLS FIRST, {ATTRIBUTES} LIMIT 15"""

WORST_LOSS_PRODUCTS = f"""
    SELECT * FROM (SELECT {ATTRIBUTES}, {_PERFORMANCE} FROM {_CURRENT_LINES} GROUP BY ALL)
    WHERE profit < 0 ORDER BY profit, {ATTRIBUTES} LIMIT 25"""

CATEGORY_MARGIN = f"""
    SELECT category, {_PERFORMANCE} FROM {PRODUCT_LINES} GROUP BY ALL ORDER BY margin_pct DESC NULLS FIRST, category"""

SUBCATEGORY_PERFORMANCE = (
    f"SELECT category, sub_category, {_PERFORMANCE} FROM {_CURRENT_LINES} GROUP BY ALL"
)

CATEGORY_TREE = (
    f"SELECT category, sub_category, sales, profit FROM ({SUBCATEGORY_PERFORMANCE})"
)

CATEGORY_ROLLUP = f"""
    SELECT if(grouping(sub_category) = 0, 'sub_category', 'category') AS level, category, sub_category, {SALES},
        if(grouping(sub_category) = 0, sum(profit),
            sum(profit::DOUBLE * leaf.sales) / nullif(sum(leaf.sales) FILTER (profit NOTNULL), 0)) AS weighted_profit
    FROM ({CATEGORY_TREE}) leaf GROUP BY category, ROLLUP (sub_category)"""

PRODUCTS_PAGE = _dashboard_sql(
    f"{ATTRIBUTES}, sales, profit, units, margin_pct",
    {
        "top_n_products": TOP_N_PRODUCTS,
        "worst_loss_products": WORST_LOSS_PRODUCTS,
        "category_margin": CATEGORY_MARGIN,
        "subcategory_performance": SUBCATEGORY_PERFORMANCE,
    },
)

SEGMENT_OVERVIEW = f"""
    SELECT segment, {SALES}, {PROFIT}, {ORDERS}, {_CUSTOMERS}, {_MARGIN}
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, segment"""

TOP_N_CUSTOMERS = f"""
    SELECT customer_name, segment, market, {SALES}, {PROFIT}, {ORDERS}
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY 5 DESC NULLS FIRST, 1, 2, 3 LIMIT 20"""

REGION_SALES = f"""
    SELECT region, {SALES}, {PROFIT} FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, region"""

TOP_COUNTRIES = f"""
    SELECT country, {SALES}, {PROFIT}
    FROM {CUSTOMER_LINES} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, country LIMIT 20"""

SEGMENT_MARKET_SALES = (
    f"SELECT segment, market, {SALES} FROM {CUSTOMER_LINES} GROUP BY ALL"
)

_MARKETS = ("Illyx", "Norvale", "Ostmere", "Quorra", "Sudara", "Tamrin", "Veskar")
_MARKET_CELLS = {name.lower(): f"market = '{name}'" for name in _MARKETS} | {
    "other_markets": f"market ISNULL OR market NOT IN {_MARKETS}"
}

SEGMENT_MARKET_PIVOT = (
    "SELECT segment, {} FROM {} GROUP BY segment ORDER BY segment".format(
        ", ".join(
            cast_money(f"coalesce(sum(sales) FILTER ({sql}), 0)") + f" AS {name}"
            for name, sql in _MARKET_CELLS.items()
        ),
        CUSTOMER_LINES,
    )
)

CUSTOMERS_PAGE = _dashboard_sql(
    "customer_name, segment, market, region, country, sales, profit, orders, customers, margin_pct",
    {
        "segment_overview": SEGMENT_OVERVIEW,
        "top_n_customers": TOP_N_CUSTOMERS,
        "region_sales": REGION_SALES,
        "top_countries": TOP_COUNTRIES,
        "segment_market_sales": SEGMENT_MARKET_SALES,
    },
)

CURRENT_PRODUCTS = "SELECT * FROM wh_dim_product WHERE is_current"

CATALOG_AS_OF = """
    SELECT DISTINCT ON (product_id) * FROM wh_dim_product
    WHERE DATE '2021-12-31' BETWEEN start_date AND coalesce(end_date, DATE '2021-12-31') ORDER BY start_date DESC"""

PRODUCT_VERSIONS = """
    SELECT * EXCLUDE (product_key, product_id, category, sub_category) FROM wh_dim_product
    WHERE product_id = 'STA-PA-0000000001' ORDER BY start_date"""

_VERSION_COUNTS = """(
    SELECT product_id, count(*) AS version_count, min(start_date) AS first_seen FROM wh_dim_product GROUP BY ALL)"""

VERSION_SUMMARY = f"""
    SELECT count(*) AS total_products, count(*) FILTER (version_count > 1) AS changed_products,
        max(version_count) AS max_versions, (sum(version_count) - count(*))::BIGINT AS total_extra_versions
    FROM {_VERSION_COUNTS}"""

VERSION_HISTOGRAM = f"SELECT version_count, count(*) AS num_products FROM {_VERSION_COUNTS} GROUP BY 1 ORDER BY 1"

MULTI_VERSION_PRODUCTS = f"SELECT * FROM {_VERSION_COUNTS} WHERE version_count > 1 ORDER BY 2 DESC, product_id"

SEARCH_PRODUCTS = f"""
    SELECT * FROM {_VERSION_COUNTS} WHERE version_count > 1 AND regexp_matches(product_id, 'sta-p[ae]|^gad-', 'i')
    ORDER BY 2 DESC, product_id"""

_IN_DATE_ORDER = "(PARTITION BY product_id ORDER BY start_date)"
_STATUS = "if(is_current, 'Current', 'Expired') AS status"
_DAYS_ACTIVE = "coalesce(end_date - start_date + 1, DATE '2024-07-01' - start_date)::INTEGER AS days_active"

VERSION_DURATIONS = (
    f"SELECT *, {_DAYS_ACTIVE} FROM wh_dim_product ORDER BY product_id, start_date"
)

VERSION_TIMELINE = f"""
    SELECT *, 'v' || row_number() OVER {_IN_DATE_ORDER} AS version, {_STATUS}, {_DAYS_ACTIVE},
        coalesce(end_date, DATE '2024-07-01') AS effective_end, coalesce(end_date::TEXT, 'Present') AS end_label
    FROM wh_dim_product"""

VERSION_CHANGE_LOG = f"""
    SELECT product_id, (row_number() OVER earlier)::INTEGER AS version, attribute, value,
        lag(value) OVER earlier AS previous_value, value IS DISTINCT FROM lag(value, 1, value) OVER earlier AS changed
    FROM wh_dim_product UNPIVOT INCLUDE NULLS (value FOR attribute IN ({ATTRIBUTES}))
    WINDOW earlier AS (PARTITION BY product_id, attribute ORDER BY start_date)"""

VERSION_REVENUE = f"""
    SELECT product_id, product_key, {cast_money("coalesce(sum(sales), 0)")} AS sales,
        {cast_money("coalesce(sum(profit), 0)")} AS profit, {ORDERS}
    FROM wh_dim_product LEFT JOIN wh_fact_orders USING (product_key) GROUP BY ALL"""

VERSION_MONTHLY_SALES = f"""
    SELECT product_id, year, month, product_key, {SALES}, {PROFIT}, version, printf('%d-%02d', year, month) AS period
    FROM {DATED_LINES}
    JOIN (
        SELECT *, 'v' || row_number() OVER {_IN_DATE_ORDER} || ' (from ' || start_date || ')' AS version
        FROM wh_dim_product) USING (product_key)
    GROUP BY ALL"""

HISTORY_PAGE = f"""
    WITH numbered AS (
        SELECT *, (row_number() OVER {_IN_DATE_ORDER})::INTEGER AS version FROM ({CHANGED_VERSIONS})),
    changes AS (
        SELECT product_id, version, (count(*) FILTER (changed))::INTEGER AS changed_attributes
        FROM ({VERSION_CHANGE_LOG}) GROUP BY ALL)
    SELECT product_key, product_id, version, version_count, {_STATUS}, {_DAYS_ACTIVE}, changed_attributes,
        sales, profit, orders
    FROM numbered
    JOIN {_VERSION_COUNTS} USING (product_id)
    JOIN changes USING (product_id, version)
    JOIN ({VERSION_REVENUE}) USING (product_id, product_key)"""
