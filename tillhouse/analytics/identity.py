"""Entity resolution for dimensions: link related product ids and match duplicate customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    forall,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.names import name_key
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import materialize

# Records with the same name key match if they agree on any of these column groups. Each group includes a location,
# as segment has too few values to be useful alone. State and region are paired because their names recur across markets.
_MATCH_COLUMN_GROUPS = (("country",), ("state", "region"), ("market", "segment"))


def product_lineage(products: DataFrame) -> DataFrame:
    """Assign each product id to a family: the connected component of ids linked by current or historical names.

    Reports that group by product name can conflate products in the same family.
    """
    components = connected_components(products, member="product_id", via="product_name")
    return components.toDF("product_id", "family_id", "family_size")


def match_customers(customers: DataFrame) -> DataFrame:
    """Group duplicate customers, adding each group's lowest key as `person_key` and its size as `person_rows`.

    Two records match if they share a `name_key` and agree on one of the `_MATCH_COLUMN_GROUPS`. Matching is
    transitive. Records with the same name that share only a segment, or only a market, do not match.
    """
    keyed_customers = materialize(
        customers.withColumn("name_key", name_key(col("customer_name")))
    )
    match_keys = (
        when(
            forall(array(*columns), isnotnull),
            struct("name_key", lit(group_index), array(*columns)),
        )
        for group_index, columns in enumerate(_MATCH_COLUMN_GROUPS)
    )
    edges = keyed_customers.select(
        "customer_key", explode(array(*match_keys)).alias("clue")
    )
    components = connected_components(edges, member="customer_key", via="clue")
    return keyed_customers.join(
        components.toDF("customer_key", "person_key", "person_rows"), "customer_key"
    )
