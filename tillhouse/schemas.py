"""Schemas for the order feed and the four warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def string_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to `StringType`, for use with `build_schema`."""
    return dict.fromkeys(names, StringType())


DATE_COLUMNS = ("order_date", "ship_date")

# The feed has no customer ID, so these six columns form the customer's natural key.
CUSTOMER_COLUMNS = ("customer_name", "segment", "state", "country", "market", "region")

# SCD Type 2 tracked attributes: a change in any of them creates a new product version.
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")

ORDER_ATTRIBUTES = ("ship_mode", "order_priority")

MEASURE_TYPES = {
    "sales": DecimalType(12, 4),
    "quantity": IntegerType(),
    "discount": DecimalType(6, 4),
    "profit": DecimalType(12, 4),
    "shipping_cost": DecimalType(10, 4),
}

# Data type of all monetary totals.
MONEY_TOTAL_TYPE = DecimalType(22, 4)

FEED_COLUMNS = (
    "order_id",
    *DATE_COLUMNS,
    *CUSTOMER_COLUMNS,
    "product_id",
    *PRODUCT_ATTRIBUTES,
    *MEASURE_TYPES,
    *ORDER_ATTRIBUTES,
)

RAW_FEED_SCHEMA = build_schema(**string_columns(*FEED_COLUMNS))

FEED_FILES_SCHEMA = build_schema(**string_columns("file_name", "content"))

ARRIVALS_SCHEMA = build_schema(
    arrival_id=LongType(), received_at=TimestampType(), **string_columns(*FEED_COLUMNS)
)

DIM_DATE_SCHEMA = build_schema(
    date_key=LongType(),
    full_date=DateType(),
    day=ShortType(),
    month=ShortType(),
    month_name=StringType(),
    quarter=ShortType(),
    year=ShortType(),
    weekday=ShortType(),
    weekday_name=StringType(),
    is_weekend=BooleanType(),
)

DIM_CUSTOMER_SCHEMA = build_schema(
    customer_key=LongType(), **string_columns(*CUSTOMER_COLUMNS)
)

DIM_PRODUCT_SCHEMA = build_schema(
    product_key=LongType(),
    **string_columns("product_id", *PRODUCT_ATTRIBUTES),
    start_date=DateType(),
    end_date=DateType(),
    is_current=BooleanType(),
)

FACT_ORDERS_SCHEMA = build_schema(
    fact_key=LongType(),
    order_id=StringType(),
    date_key=LongType(),
    ship_date_key=LongType(),
    customer_key=LongType(),
    product_key=LongType(),
    **MEASURE_TYPES,
    **string_columns(*ORDER_ATTRIBUTES),
)

# Fact rows that match on all of these columns are duplicates of the same order line.
BUSINESS_COLUMNS = tuple(
    name for name in FACT_ORDERS_SCHEMA.names if name != "fact_key"
)

# Maps each foreign key of the fact table to the (table, column) it references.
FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "ship_date_key": ("dim_date", "date_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product_scd2", "product_key"),
}

# In load order: dimensions come before the fact table that references them.
WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product_scd2": DIM_PRODUCT_SCHEMA,
    "fact_orders": FACT_ORDERS_SCHEMA,
}
