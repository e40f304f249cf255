"""Size-balanced sharding, using longest-processing-time (LPT) scheduling of groups that must be co-located."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64, zeroifnull

from tillhouse.llm.columns import shields_other_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import number_rows
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.sources.scratch import materialize

# Target number of groups per shard in each lane (hash bucket), enough for its smallest groups to balance the shards.
_GROUPS_PER_SHARD_AND_LANE = 500
_MAX_LANES = 10_000


@shields_other_columns
def assign_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    shards: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot`, a contiguous zero-based row index within the shard.

    Rows with the same `group` value, including null, get the same shard and consecutive slots, sorted by `order_by`.
    Groups are assigned, largest first, to the shard with the lowest total `size`; null sizes count as 0. Ties are
    broken by group value and then by lowest shard, so results are deterministic. A group larger than the average
    shard size gets a dedicated shard. Duplicate rows are preserved, each in its own slot. Existing `shard` and `slot`
    columns are overwritten; all others pass through.

    Groups are hashed into lanes that are scheduled independently, each with its own heap. Groups too large to balance
    within a lane are scheduled first on a single heap; there are at most two of these per shard and lane.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1.")
    keyed_rows = rows.withColumns(
        {"_group": group, "_size": zeroifnull(size).cast("long")}
    ).drop("shard", "slot")
    groups = keyed_rows.groupBy("_group").agg(
        F.sum("_size").alias("size"), count("*").alias("rows")
    )
    assignments = _assign_groups_to_shards(materialize(groups), shards)

    sharded = lookup_join(
        keyed_rows,
        assignments.select("_group", "shard"),
        ["_group"],
        null_safe=True,
        row_id=order_by,
    )
    sort_columns = [col(name) for name in ("shard", "_group", *order_by)]
    numbered = number_rows(
        sharded,
        sort_columns,
        "_number",
        partitions=shuffle_partitions(rows.sparkSession),
    )
    shard_offsets = lit(
        list(accumulate(_collect_shard_totals(assignments, "rows", shards), initial=1))
    )
    slot = col("_number") - shard_offsets[col("shard")]
    return numbered.withColumn("slot", slot).drop("_group", "_size", "_number")


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    num_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    num_lanes = min(num_groups // (shards * _GROUPS_PER_SHARD_AND_LANE) + 1, _MAX_LANES)
    schema = groups.withColumn("shard", lit(0)).schema

    def schedule_groups(
        subset: DataFrame, num_lanes: int, loads: Sequence[float]
    ) -> DataFrame:
        with_lanes = subset.withColumn("lane", pmod(xxhash64("_group"), lit(num_lanes)))
        sorted_groups = with_lanes.repartition("lane").sortWithinPartitions(
            "lane", desc("size"), "_group"
        )
        return materialize(
            sorted_groups.mapInArrow(
                partial(_assign_to_least_loaded, loads=loads), schema
            )
        )

    is_large = col("size") > (total_size or 0) / (2 * shards * num_lanes)
    large_assignments = schedule_groups(groups.filter(is_large), 1, [0] * shards)
    # Initialise each lane with its share of the per-shard load from the large groups.
    initial_loads = [
        load / num_lanes
        for load in _collect_shard_totals(large_assignments, "size", shards)
    ]
    return large_assignments.unionByName(
        schedule_groups(groups.filter(~is_large), num_lanes, initial_loads)
    )


def _assign_to_least_loaded(
    batches: Iterable[pa.RecordBatch], loads: Sequence[float]
) -> Iterator[pa.RecordBatch]:
    current_lane, heap = None, []
    for batch in batches:
        shard_ids = []
        for lane, size in zip(batch["lane"].to_pylist(), batch["size"].to_pylist()):
            if lane != current_lane:
                current_lane = lane
                heap = sorted((load, shard) for shard, load in enumerate(loads))
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_ids.append(shard)
        yield batch.drop_columns("lane").append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )


def _collect_shard_totals(
    assignments: DataFrame, column: str, shards: int
) -> list[int]:
    totals = dict(assignments.groupBy("shard").sum(column).collect())
    return [totals.get(shard, 0) for shard in range(shards)]
