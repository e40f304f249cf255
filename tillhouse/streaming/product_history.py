"""Incrementally maintain SCD2 product history from order lines that arrive out of order.

A late line can split, merge or backdate versions, so updates cannot be derived from the history alone. The store also
keeps `sightings`: every distinct observation of a product's attributes on a date. Duplicate sightings have no effect,
so replaying a batch is idempotent. Both tables are hash-partitioned by product ID. A batch reads sightings and
rewrites history only for partitions where it conflicts with a product's existing history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.ordering import is_distinct_from
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dimensions import product_history
from tillhouse.plans.feed import loadable_lines
from tillhouse.schemas import DIM_PRODUCT_SCHEMA, PRODUCT_ATTRIBUTES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Release
from tillhouse.streaming.runner import start_publishing

_HISTORY_SCHEMA = StructType(
    [column for column in DIM_PRODUCT_SCHEMA if column.name != "product_key"]
)

NUM_PRODUCT_PARTITIONS = 64

# Each batch appends its own sightings. After this many batches, the table is compacted and deduplicated.
BATCHES_PER_COMPACTION = 200


def start_product_history(
    arrivals: DataFrame,
    output: str,
    every: str | None = None,
    parts: int = NUM_PRODUCT_PARTITIONS,
) -> StreamingQuery:
    """Start a stream that maintains `product_history` in the store at `output` from all lines received so far.

    The partition count, `parts`, is fixed when the store is created. It should be well above the number of products
    changed per batch.
    """
    sightings = loadable_lines(arrivals).select(
        "product_id", "order_date", *PRODUCT_ATTRIBUTES
    )
    schemas = {"sightings": sightings.schema, "product_history": _HISTORY_SCHEMA}
    return start_publishing(
        sightings,
        add_sightings,
        schemas,
        output,
        every,
        split_by=f"pmod(hash(product_id), {parts:d})",
    )


def add_sightings(release: Release, batch: DataFrame) -> Release:
    """Publish a batch of sightings and the updated product history in a single commit."""
    sightings = materialize(batch.distinct())
    _, candidate_history = release.take_out(
        "product_history", release.parts_of("product_history", sightings)
    )
    affected_ids = materialize(_find_products_to_rebuild(sightings, candidate_history))
    partitions = release.parts_of("product_history", affected_ids)
    appends = {"sightings": sightings}
    if partitions:
        _, existing_df = release.take_out("sightings", partitions)
        release, history = release.take_out("product_history", partitions)
        affected_sightings = lookup_join(
            existing_df.unionByName(sightings),
            affected_ids,
            ["product_id"],
            "left_semi",
        )
        unaffected_history = history.join(affected_ids, "product_id", "left_anti")
        appends["product_history"] = unaffected_history.unionByName(
            product_history(affected_sightings)
        )

    sightings_table = release.tables["sightings"]
    if (
        len({folder.rpartition("/")[0] for folder in sightings_table.folders})
        >= BATCHES_PER_COMPACTION
    ):
        release, existing_df = release.take_out(
            "sightings", release.parts_of("sightings", release.table("sightings"))
        )
        appends["sightings"] = existing_df.unionByName(sightings).distinct()

    def rebalance_by_partition(df: DataFrame) -> DataFrame:
        return df.withColumn("part", expr(sightings_table.split_by)).hint(
            "rebalance", "part"
        )

    return release.publish(
        append={name: rebalance_by_partition(df) for name, df in appends.items()}
    )


def _find_products_to_rebuild(sightings: DataFrame, history: DataFrame) -> DataFrame:
    """Return product IDs with a sighting that differs from the version effective on its date; only these can change."""
    attributes = struct(*PRODUCT_ATTRIBUTES)
    versions = history.select("product_id", "start_date", attributes.alias("in_force"))
    joined_df = asof_join(sightings, versions, by="product_id", on="order_date")
    return (
        joined_df.filter(is_distinct_from(attributes, col("in_force")))
        .select("product_id")
        .distinct()
    )
