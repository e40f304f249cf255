"""Find near-duplicate candidates: lines containing another line's segment at an offset the edit budget allows.

A line generates nearly one probe per character, and very few of them match. Instead of the probes, we therefore
shuffle short text spans (`stretch`), one per zone of a line. All spans with the same class and zone share a `slot` and
go to the same task, which indexes their segments and only then generates their probes.

For small edit budgets, segments in the first half are anchored to the start of the line and the rest to its end, so
the same probes cover every length in a class. For large budgets (sliding classes), the whole line is segmented from
its start and probed at every reachable position. Each segment is then indexed in every zone that edits can shift it to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.layout import union_all
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.session import setting
from tillhouse.sources.scratch import materialize

# Minimum edit budget at which a line is probed at every position. These tuning constants do not affect results.
SLIDING_MIN_EDITS = 20

_SEGMENTS_PER_ZONE = 4

# Above this many indexed lines, a class's slots are too large for one task, so its probes are shuffled by join key.
SLOT_LINES = 300_000

# Unless this is disabled, Spark reshuffles rows by slot and key even when they are already partitioned by slot.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# The pattern matches all but the last byte of a UTF-8 character in text decoded as one character per byte.
_BYTEWISE = "ISO-8859-1"
_LEADING_BYTES = r"(?s)[\xC2-\xF4](?:(?<=[\xF0-\xF4])..|(?<=[\xE0-\xEF]).)?"

_LINE_COLUMNS = ("tag", "length", "own", "width", "class_edits")


def find_shared_segments(classified_lines: DataFrame, num_passes: int) -> DataFrame:
    """Return blocking `key`s for each line's `tag`. Two near-duplicates share a key under which one is `indexed`.

    The input has each `line` with its `length` and `edits`, once per class that it probes. A class is a `context` with
    a segment `width` and `class_edits`. A line is indexed only where `own` is true. Segments that occur in the same
    set of lines share a key, which avoids comparing those lines once per segment; `holders` is the size of that set.
    Slots are processed in `num_passes` passes, with only one pass on disk at a time.
    """
    spark = classified_lines.sparkSession
    join_keys = ["context", "width"]
    large_classes = materialize(
        classified_lines.filter("own")
        .groupBy(*join_keys)
        .count()
        .filter(col("count") > SLOT_LINES)
        .select(*join_keys)
    )
    matches = []
    if not large_classes.isEmpty():
        large_class_lines = lookup_join(
            classified_lines, large_classes, join_keys, "left_semi", row_id=["tag"]
        )
        classified_lines = lookup_join(
            classified_lines, large_classes, join_keys, "left_anti", row_id=["tag"]
        )
        matches += [
            _join_probes_to_index(
                _extract_zone_spans(large_class_lines, pass_index, 4 * num_passes)
            )
            for pass_index in range(4 * num_passes)
        ]
    with setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        matches += [
            _by_slot(_extract_zone_spans(classified_lines, pass_index, num_passes))
            for pass_index in range(num_passes)
        ]
    return union_all(matches)


def _by_slot(stretches: DataFrame) -> DataFrame:
    repartitioned = stretches.repartition(
        shuffle_partitions(stretches.sparkSession), "slot"
    )

    # Block predicate pushdown and column pruning here so that the index and the probes can reuse the same shuffle.
    spans = repartitioned.select(
        "slot", evaluate_once_per_row(*map(col, stretches.drop("slot").columns))
    )
    return _materialize_matches(
        _build_probes(spans).join(
            _build_segment_index(spans).hint("shuffle_hash"), ["slot", "segment"]
        )
    )


def _join_probes_to_index(stretches: DataFrame) -> DataFrame:
    return _materialize_matches(
        lookup_join(
            _build_probes(stretches),
            _build_segment_index(stretches),
            ["slot", "segment"],
            row_id=["tag"],
        )
    )


def _materialize_matches(matches: DataFrame) -> DataFrame:
    """Materialize the probes that matched another line.

    Lines indexed under the same segment match each other; a segment's only indexed line is added explicitly.
    """
    tag = col("tag")
    sole_indexed_tag = col("sole_holder")
    length_in_range = col("length").between(col("shortest"), col("longest"))
    probe_entry = struct(tag, "indexed")
    index_entry = struct(sole_indexed_tag.alias("tag"), lit(True).alias("indexed"))
    entries = when(sole_indexed_tag.isNull(), array(probe_entry)).when(
        sole_indexed_tag != tag, array(probe_entry, index_entry)
    )
    return materialize(
        matches.select(
            "key", "holders", inline(when(length_in_range, entries))
        ).distinct()
    )


def _is_sliding_class() -> Column:
    return (col("class_edits") >= SLIDING_MIN_EDITS) & (col("width") > 0)


def _segments_per_zone() -> Column:
    """Return the zone size in segments. For a sliding class, it is at least twice the maximum shift from edits."""
    max_shift = when(
        _is_sliding_class(), ceil(col("class_edits") / col("width")).cast("int")
    )
    return greatest(2 * max_shift, lit(_SEGMENTS_PER_ZONE))


def _last_segment_index() -> Column:
    length, width = col("length"), col("width")
    return (
        when(_is_sliding_class(), (length / width).cast("int") - 1)
        .when(width > 0, col("class_edits"))
        .otherwise(0)
    )


def _segment_start(segment_index: Column) -> Column:
    """Return the start offset of the segment at the zero-based `segment_index`."""
    width = col("width")
    segments_after = col("class_edits") - segment_index
    return when(
        _is_sliding_class() | (segment_index <= segments_after), segment_index * width
    ).otherwise(col("length") - (segments_after + 1) * width)


def _probe_radius(segment_index: Column) -> Column:
    """Return the number of positions to probe on either side of a segment's start."""
    return when(_is_sliding_class(), 0).otherwise(
        least(segment_index, col("class_edits") - segment_index)
    )


def _extract_zone_spans(
    classified_lines: DataFrame, turn: int, num_passes: int
) -> DataFrame:
    """For each zone in pass `turn`, extract the span (`stretch`) from `offset` that covers its segments and probes.

    A zone consists of segments `opening` to `closing`; segments `first` to `last` are indexed in it.
    """
    zone, width, zone_start, zone_end, first, last = map(
        col, ("zone", "width", "opening", "closing", "first", "last")
    )
    zone_size = _segments_per_zone()
    max_segment_index = _last_segment_index() + when(
        _is_sliding_class(), col("edits") / width
    ).otherwise(0)
    ascii_bytes = when(
        octet_length("line") == col("length"), col("line").cast("binary")
    )
    zones = sequence(lit(0), (max_segment_index / zone_size).cast("int"))
    line_zones = classified_lines.withColumn("plain", ascii_bytes).withColumn(
        "zone", explode(zones)
    )
    line_zones = line_zones.filter(
        pmod(F.hash("context") % num_passes + zone, lit(num_passes)) == turn
    )
    line_zones = line_zones.withColumns(
        {"opening": zone * zone_size, "closing": (zone + 1) * zone_size - 1}
    )

    # The matching segment's shift is bounded by both the edit budget and the number of preceding segments.
    # Probes come from the longer line, where each backward shift needs a second edit to compensate.
    max_forward_shift = least("edits", zone_start) / width
    max_backward_shift = least(
        ceil(shiftright("edits", 1) / width), floor(try_divide(zone_end, width - 1)) + 1
    )
    lookbehind, lookahead = (
        when(_is_sliding_class(), shift.cast("int")).otherwise(0)
        for shift in (max_forward_shift, max_backward_shift)
    )
    with_ranges = line_zones.withColumns(
        {
            "first": zone_start - lookbehind,
            "last": least(zone_end + lookahead, _last_segment_index()),
        }
    )
    offset = _segment_start(first) - _probe_radius(first)
    end = greatest(
        _segment_start(last) + _probe_radius(last) + width,
        when(_is_sliding_class(), (zone_end + 2) * width - 1),
    )
    bounds = evaluate_once_per_row(offset.alias("offset"), (end - offset).alias("span"))
    substrings = [
        substring(column, col("offset") + 1, col("span"))
        for column in ("plain", "line")
    ]
    span_bytes = coalesce(substrings[0], _to_single_byte_chars(substrings[1])).alias(
        "stretch"
    )
    slot = F.hash("context", width, zone).alias("slot")
    with_bounds = with_ranges.filter(first <= last).select("*", bounds)
    return with_bounds.select(
        *_LINE_COLUMNS, zone_start, zone_end, first, last, slot, "offset", span_bytes
    )


def _to_single_byte_chars(text: Column) -> Column:
    """Map each character to a single byte, allowing constant-time access by position.

    Non-ASCII characters may collide, which at worst adds a comparison of the full lines.
    """
    return encode(
        regexp_replace(decode(text.cast("binary"), _BYTEWISE), _LEADING_BYTES, ""),
        _BYTEWISE,
    )


def _segments(stretches: DataFrame) -> DataFrame:
    """Explode spans into one row per segment, with its zero-based index (`before`) and one-based `start` in the span."""
    segment_index = col("before")
    position_columns = {
        "start": _segment_start(segment_index) - col("offset") + 1,
        "rank": when(_is_sliding_class(), 0).otherwise(segment_index),
    }
    return stretches.withColumn(
        "before", explode(sequence("first", "last"))
    ).withColumns(position_columns)


def _hash_segment(start: Column) -> Column:
    # Spark packs a join key of two integers into one long. A hash collision only adds a comparison.
    segment_hash = xxhash64("rank", substring("stretch", start, col("width")))
    return shiftright(segment_hash, 32).cast("int").alias("segment")


def _build_probes(stretches: DataFrame) -> DataFrame:
    shift, start, segment_index, width = map(col, ("shift", "start", "before", "width"))
    in_zone = segment_index.between(col("opening"), col("closing"))
    remaining_chars = F.length("stretch") + 1 - width - start
    max_shift = least(
        when(_is_sliding_class() & in_zone, width - 1).otherwise(
            _probe_radius(segment_index)
        ),
        remaining_chars,
    )
    shifts = explode(sequence(-_probe_radius(segment_index), max_shift))
    probes = _segments(stretches).withColumn("shift", shifts)

    # Near the start of a line, most positions are beyond the maximum shift of both this segment and the next.
    is_reachable = (
        ~_is_sliding_class()
        | (shift <= segment_index)
        | (width - shift <= segment_index + 1)
    )
    is_indexed = col("own") & (shift == 0)
    return probes.filter(is_reachable).select(
        "slot",
        _hash_segment(start + shift),
        "tag",
        "length",
        is_indexed.alias("indexed"),
    )


def _build_segment_index(stretches: DataFrame) -> DataFrame:
    """Return one row per slot and `segment`, with a `key` for its set of lines and the line lengths that may probe it.

    For a near-duplicate pair, only the longer line needs to find the shorter one.
    """
    min_tag = F.min("tag")
    indexed_segments = _segments(stretches.filter("own"))
    return indexed_segments.groupBy("slot", _hash_segment(col("start"))).agg(
        xxhash64(min_tag, F.sum(F.hash("tag"))).alias("key"),
        count("*").alias("holders"),
        when(min_tag == F.max("tag"), min_tag).alias("sole_holder"),
        F.min("length").alias("shortest"),
        F.max(col("length") + col("class_edits")).alias("longest"),
    )
