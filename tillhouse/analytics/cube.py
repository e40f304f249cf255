"""Sales cube over year, market, segment and category, with exact distinct order counts.

Spark's built-in cube with a distinct count would shuffle sixteen copies of every order. Instead, the sixteen grouping
sets are built from pre-aggregated totals, and an order is only expanded along dimensions that vary across its lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, first, lit, sequence, when

from tillhouse.functions.ordering import is_distinct_from
from tillhouse.operators.layout import combine_metrics
from tillhouse.plans.star import lines_with_attributes, totals_by
from tillhouse.warehouse import Warehouse

# Each dimension's bit in the `rolled_up` bitmask, set in rows that aggregate over that dimension.
DIMENSIONS = {"year": 8, "market": 4, "segment": 2, "category": 1}

_GROUPING_COLUMNS = ("rolled_up", *DIMENSIONS)


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Return line count, sales, profit and order count by grouping set (`rolled_up`) and dimension values."""
    lines_df = lines_with_attributes(warehouse, *DIMENSIONS)
    totals_df = totals_by(
        _expand_grouping_sets(totals_by(lines_df, *DIMENSIONS)), *_GROUPING_COLUMNS
    )
    return combine_metrics(
        [
            totals_df.select(*_GROUPING_COLUMNS, "lines", "sales", "profit"),
            _count_distinct_orders(lines_df),
        ],
        _GROUPING_COLUMNS,
    )


def _count_distinct_orders(lines_df: DataFrame) -> DataFrame:
    """Count distinct orders per cube cell.

    Counts are additive over dimensions that are constant within an order, so only varying ones need deduplication.
    """
    order_window = Window.partitionBy("order_id")
    diff_mask = sum(
        is_distinct_from(col(name), first(name).over(order_window)).cast("int") * bit
        for name, bit in DIMENSIONS.items()
    )
    # Deduplicating caps the rows per order at the cube's finest-grain cell count, however many lines it has.
    cells_df = (
        lines_df.select("order_id", *DIMENSIONS)
        .distinct()
        .withColumn("varying", diff_mask)
    )
    cells_df = cells_df.withColumn("varying", bit_or("varying").over(order_window))

    merged_mask = col("rolled_up").bitwiseAND(col("varying"))
    merged_cells_df = (
        _expand_grouping_sets(cells_df)
        .filter(col("rolled_up") == merged_mask)
        .distinct()
    )
    counts_df = merged_cells_df.groupBy(
        "varying", merged_mask.alias("merged"), *DIMENSIONS
    ).count()
    additive_counts_df = _expand_grouping_sets(counts_df).filter(
        col("merged") == merged_mask
    )
    return additive_counts_df.groupBy(*_GROUPING_COLUMNS).agg(
        F.sum("count").alias("orders")
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Expand each row into one row per grouping set (`rolled_up`), setting the rolled-up dimensions to null."""
    grouping_ids = sequence(lit(0), lit(sum(DIMENSIONS.values())))
    return df.withColumn("rolled_up", explode(grouping_ids)).withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in DIMENSIONS.items()
        }
    )
