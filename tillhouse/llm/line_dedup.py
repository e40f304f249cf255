"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Near duplicates are found with a partition-based edit similarity join (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
A line with an edit threshold of t is split into t + 1 segments. At least one segment must appear unchanged in a
matching line, with no more edits than segments on either side of it. Probing a segment index, keyed by length class,
with a few substrings therefore finds all of a line's matches. The number of probes grows quadratically with t, so long
lines use a sliding window with one probe per position instead.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.llm.buckets import probe_buckets
from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.edit_distance import (
    character_counts,
    common_prefix_length,
    edit_distance_lower_bound,
    within_any_limit,
)
from tillhouse.llm.segments import SLIDING_MIN_EDITS, SLOT_LINES, find_shared_segments
from tillhouse.llm.texts import WORD_PATTERN, document_key
from tillhouse.operators.joins import SkewedKeys, lookup_join, null_safe_join
from tillhouse.operators.layout import union_all
from tillhouse.operators.sizes import estimated_bytes
from tillhouse.sources.scratch import materialize, workspace

_DOCUMENT_KEY = ["doc_id", "_text_hash"]

# Each line is shuffled more than once, so large inputs are processed in passes, with only one pass on disk at a time.
_MOST_TURNS, TURN_BYTES = 24, 160 * 1024 * 1024

# Line count above which a key is split as skewed, and the maximum number of split rounds. Neither affects results.
CROWD, _SPLITS = 1_000, 2

# Maximum number of blocking keys carried on each row to avoid comparing a pair of lines once per shared key.
_MAX_LISTED_KEYS = 16

# Edit distance is quadratic in line length. A key gets one task per _TASK_STEPS steps (a second or two of work).
# Each task needs all of the key's lines, so _COPIED_LINES caps the replicated rows. Neither affects results.
_TASK_STEPS, _COPIED_LINES = 1e9, 25_000


@dataclass(frozen=True)
class EditTolerance:
    """Near-duplicate threshold: one edit per `chars_per_edit` characters of the shorter line.

    The threshold is uncapped unless `max_edits` is set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20

    def __post_init__(self):
        if (
            self.max_edits is not None and self.max_edits < 1
        ) or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must be None or at least 1, and chars_per_edit at least 2."
            )

    def length_class(self, length: Column) -> Column:
        """Return the length class for `length`. A pair of lines is compared in the shorter line's class."""
        return floor(length / self.chars_per_edit).cast("int")

    def edits(self, length_class: Column) -> Column:
        """Return the maximum edit distance allowed for a length class."""
        return (
            length_class
            if self.max_edits is None
            else least(length_class, lit(self.max_edits))
        )


@shields_other_columns
def remove_repeated_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove lines from each `text` that are exact or near duplicates of any earlier line in the input.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then position, so duplicates within a document
    are also removed. Every row is returned with the deduplicated `text` and the counts `n_lines` (lines containing
    a word), `n_exact_repeats` and `n_near_repeats`. Existing columns with these names are overwritten.

    Lines without a word are always kept. A null text stays null, and a text with all lines removed becomes empty.
    Rows with the same id are ordered by text hash; rows with the same id and text are treated as one document and
    get the same result. Lines are compared in full, regardless of length.
    """
    keyed = docs.withColumns(document_key())
    with workspace(docs.sparkSession) as persist_result:
        dedup_results = persist_result(
            _verdicts(keyed.select(*_DOCUMENT_KEY, "text"), tolerance)
        )

    joined = null_safe_join(keyed, dedup_results, _DOCUMENT_KEY, "left")
    joined = joined.select(
        "*", evaluate_once_per_row(split("text", "\n").alias("_lines"))
    )
    lines = col("_lines")
    kept_indices = coalesce("_kept", array())
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )
    joined = joined.select("*", evaluate_once_per_row(blank_indices.alias("_blank")))
    n_lines = coalesce(array_size(lines) - array_size("_blank"), lit(0)).cast("long")
    n_first_occurrences = coalesce("_firsts", lit(0))
    output_lines = transform(
        sort_array(concat(kept_indices, col("_blank"))), lambda i: lines[i]
    )
    return joined.withColumns(
        {
            "text": array_join(output_lines, "\n"),
            "n_lines": n_lines,
            "n_exact_repeats": n_lines - n_first_occurrences,
            "n_near_repeats": n_first_occurrences - F.size(kept_indices),
        }
    ).drop("_text_hash", "_firsts", "_kept", "_lines", "_blank")


def _verdicts(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return each document's count of first-occurrence lines and the indices of the lines to keep."""
    unique_lines = materialize(_get_first_occurrences(docs), compact=True)
    lines = unique_lines.withColumn(
        "edits", tolerance.edits(tolerance.length_class(col("length")))
    )
    candidates = _get_candidate_lines(
        lines,
        _build_blocking_keys(
            _assign_length_classes(lines, tolerance), estimated_bytes(unique_lines)
        ),
    )
    near_duplicates = _near_repeats(_build_candidate_entries(candidates)).withColumn(
        "near", lit(True)
    )
    return (
        unique_lines.join(near_duplicates, "place", "left")
        .select("place.*", "near")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            count("*").alias("_firsts"),
            collect_list(when(isnull("near"), col("number"))).alias("_kept"),
        )
    )


def _get_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct line containing a word, with its first position (`place`) and content hash (`tag`)."""
    lines = docs.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    grouped = lines.filter(col("line").rlike(WORD_PATTERN)).groupBy(
        xxhash64("line").alias("tag"), "line"
    )
    return grouped.agg(
        F.min(struct(*_DOCUMENT_KEY, "number")).alias("place")
    ).withColumn("length", F.length("line"))


def _assign_length_classes(lines: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Explode each line into one row per length class in which it could match another line.

    Each class has an id (`context`), a segment `width` and an edit threshold (`class_edits`). A line is indexed only
    in its `own` class. Classes with high thresholds are merged into buckets, four per doubling of the length.
    """
    length = col("length")
    context = col("context")

    def get_bucket_size(length_class: Column) -> Column:
        doublings = F.length(F.bin(floor(length_class / SLIDING_MIN_EDITS))) - 1
        is_bucketed = tolerance.edits(length_class) >= SLIDING_MIN_EDITS
        return when(
            is_bucketed, SLIDING_MIN_EDITS // 4 * F.pow(2, doublings).cast("int")
        ).otherwise(1)

    def get_bucket_start(length_class: Column) -> Column:
        return length_class - length_class % get_bucket_size(length_class)

    own_class = tolerance.length_class(length)
    min_class = greatest(
        tolerance.length_class(length - tolerance.edits(own_class)), lit(1)
    )
    class_cols = {
        "own": context == get_bucket_start(own_class),
        "width": (
            context * tolerance.chars_per_edit / (tolerance.edits(context) + 1)
        ).cast("int"),
        "class_edits": tolerance.edits(context + get_bucket_size(context) - 1),
    }
    return (
        lines.filter(length >= tolerance.chars_per_edit)
        .withColumn(
            "context",
            explode(
                sequence(
                    get_bucket_start(min_class), own_class, get_bucket_size(min_class)
                )
            ),
        )
        .filter(context == get_bucket_start(context))
        .withColumns(class_cols)
    )


def _get_num_passes(size: int) -> int:
    return min(size // TURN_BYTES + 1, _MOST_TURNS)


def _build_blocking_keys(classified_lines: DataFrame, size: int) -> DataFrame:
    """Return, per `tag`, the sorted blocking `keys` under which it may match another line of similar length."""
    matches = find_shared_segments(classified_lines, _get_num_passes(size)).repartition(
        "tag"
    )
    is_indexed = F.max("indexed").alias("indexed")
    matches = matches.groupBy("tag", "key").agg(
        is_indexed, F.max("holders").alias("holders")
    )
    return _collect_keys_by_tag(
        _merge_keys(matches).repartition("tag").groupBy("tag", "key").agg(is_indexed)
    )


def _collect_keys_by_tag(keys: DataFrame) -> DataFrame:
    return keys.groupBy("tag").agg(
        sort_array(collect_list(struct("key", "indexed"))).alias("keys")
    )


def _merge_keys(matches: DataFrame) -> DataFrame:
    """Merge blocking keys that cover mostly the same lines. Lines that shared a key still share one afterwards.

    Near duplicates are segmented at different offsets, so the number of keys per line grows with the cluster size.
    Each line votes for its most frequent key (by `holders`), and each key is remapped to the strict majority vote of
    its lines. Templated lines have few keys and do not vote for a skewed key, which preserves its common affixes.
    """
    line_window = Window.partitionBy("tag")
    top_key = F.max(struct("holders", "key")).over(line_window)
    can_vote = (top_key["holders"] <= CROWD) | (
        count("*").over(line_window) > _MAX_LISTED_KEYS
    )

    # A key that is too large for one task is salted across many. It gets no votes, so it is never remapped.
    fits_task = col("holders") <= SLOT_LINES
    votes = matches.withColumns(
        {
            "vote": when(can_vote & fits_task, top_key["key"]),
            "part": when(~fits_task, col("tag")),
        }
    )
    key_window = Window.partitionBy("key", "part")
    vote_window = Window.partitionBy("key", "part", "vote")
    majority = when(
        2 * count("*").over(vote_window) > count("*").over(key_window), col("vote")
    )
    with_majority = votes.repartition("key", "part").withColumn("majority", majority)
    return with_majority.select(
        "tag",
        coalesce(F.max("majority").over(key_window), "key").alias("key"),
        "indexed",
    )


def _get_candidate_lines(lines: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    """Return the lines that may have a near duplicate, with their character `counts` and blocking `keys`.

    Counting characters takes about a dozen scans of a line, so it is done once, and only for lines with a blocking key.
    """
    keyed = materialize(
        lines.join(blocking_keys, "tag").withColumn(
            "counts", character_counts(col("line"))
        ),
        compact=True,
    )
    matched_entries = _prune_unmatched_entries(
        keyed.select("tag", "length", "edits", "counts", inline("keys"))
    )
    return keyed.drop("keys").join(_collect_keys_by_tag(matched_entries), "tag")


def _prune_unmatched_entries(entries: DataFrame) -> DataFrame:
    """Drop entries whose length and character counts rule out every other line with the same `key`.

    Skewed keys pass through unfiltered because they have not been split yet.
    """
    skewed_keys = _find_skewed_keys(entries)
    regular, skewed = (
        lookup_join(entries, skewed_keys, ["key"], how, row_id=["tag"])
        for how in ("left_anti", "left_semi")
    )
    others = regular.select(
        *(col(name).alias(f"other_{name}") for name in regular.columns)
    )
    join_condition = (
        (col("key") == col("other_key"))
        & (col("tag") != col("other_tag"))
        & _is_candidate_pair()
    )
    return union_all(
        [regular.join(others.hint("merge"), join_condition, "left_semi"), skewed]
    )


def _find_skewed_keys(entries: DataFrame) -> DataFrame:
    return materialize(
        entries.groupBy("key").count().filter(col("count") > CROWD).select("key")
    )


def _is_candidate_pair() -> Column:
    max_edits = least("edits", "other_edits")
    passes_length_filter = F.abs(col("length") - col("other_length")) <= max_edits
    passes_count_filter = (
        edit_distance_lower_bound(col("counts"), col("other_counts")) <= max_edits
    )
    return (
        (col("indexed") | col("other_indexed"))
        & passes_length_filter
        & passes_count_filter
    )


def _explode_keys(lines: DataFrame) -> DataFrame:
    """Materialize one row per line and key, with the line's `first_keys` and their indexed subset, `first_indexed`."""
    first_keys = F.slice("keys", 1, _MAX_LISTED_KEYS)
    indexed_keys = F.filter(first_keys, lambda entry: entry["indexed"])
    key_lists = evaluate_once_per_row(
        first_keys["key"].alias("first_keys"),
        indexed_keys["key"].alias("first_indexed"),
    )
    return materialize(
        lines.select("*", key_lists).select("*", inline("keys")).drop("keys"),
        compact=True,
    )


def _build_candidate_entries(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and key, splitting skewed keys. `edits` remains the threshold of the full line."""
    context = lit(0).cast("long").alias("context")
    entries = _explode_keys(
        candidates.select("place", "line", "length", "edits", "counts", context, "keys")
    )
    finalized = []
    for _ in range(_SPLITS):
        skewed_keys = _find_skewed_keys(entries)
        if skewed_keys.isEmpty():
            break
        affixes = materialize(
            _find_common_affixes(
                lookup_join(
                    entries, skewed_keys, ["key"], "left_semi", row_id=["place"]
                )
            )
        )
        finalized.append(
            lookup_join(
                entries, affixes.select("key"), ["key"], "left_anti", row_id=["place"]
            )
        )
        entries = _reindex_without_affixes(
            lookup_join(entries, affixes, ["key"], row_id=["place"])
        )
    return union_all([*finalized, entries])


def _find_common_affixes(entries: DataFrame) -> DataFrame:
    """Return the keys whose lines share a prefix or suffix, with the prefix (`head`) and suffix (`tail`) lengths.

    The common prefix of a set of strings is the common prefix of its lexicographic minimum and maximum.
    """
    line_and_reverse = (col("line"), reverse("line"))
    key_stats = entries.groupBy("key").agg(
        array(
            *(
                agg_fn(column)
                for column in line_and_reverse
                for agg_fn in (F.min, F.max)
            )
        ).alias("extremes"),
        F.min("length").alias("shortest"),
        F.max("edits").alias("class_edits"),
    )
    extremes = col("extremes")
    with_prefix = key_stats.withColumn(
        "head", common_prefix_length(extremes[0], extremes[1])
    )
    suffix_len = least(
        common_prefix_length(extremes[2], extremes[3]), col("shortest") - col("head")
    ).alias("tail")
    return with_prefix.select("key", "class_edits", "head", suffix_len).filter(
        col("head") + col("tail") > col("class_edits")
    )


def _reindex_without_affixes(entries: DataFrame) -> DataFrame:
    """Reindex lines after stripping their common prefix (`head`) and suffix (`tail`), which preserves edit distance.

    This splits up lines that come from the same template, or that share a passage but continue differently.
    """
    prefix_len = col("head")
    suffix_len = col("tail")
    edits = col("class_edits")
    length = col("length") - prefix_len - suffix_len
    stripped = entries.select(
        "place",
        substring("line", prefix_len + 1, length).alias("line"),
        length.alias("length"),
        "edits",
        xxhash64(
            "context", edits, left("line", prefix_len), right("line", suffix_len)
        ).alias("context"),
        edits,
    )
    stripped = materialize(
        stripped.distinct().withColumn("tag", xxhash64("context", "line"))
    )
    length_bounds = (greatest(col("length") - edits, lit(0)), col("length"))
    min_width, max_width = (
        (bound / (edits + 1)).cast("int") for bound in length_bounds
    )
    classified = stripped.withColumn("width", explode(sequence(min_width, max_width)))
    keys = _build_blocking_keys(
        classified.withColumn("own", col("width") == max_width),
        estimated_bytes(stripped),
    )
    return _explode_keys(
        _get_candidate_lines(stripped, keys).drop("tag", "class_edits")
    )


def _near_repeats(entries: DataFrame) -> DataFrame:
    """Return the `place` of each line with an earlier near duplicate. Matched lines do not probe in later passes."""
    entries = _with_task_counts(entries)
    join_input_size = (
        entries.agg(F.sum(col("length").cast("long") * (1 + col("tasks")))).first()[0]
        or 0
    )
    num_passes = _get_num_passes(join_input_size // 2)
    matches = []
    for pass_index in range(num_passes):
        batch = entries.filter(pmod("key", lit(num_passes)) == pass_index)
        undecided = (
            batch.join(union_all(matches), "place", "left_anti") if matches else batch
        )
        matches.append(materialize(_verified(undecided, batch)))
    return union_all(matches).distinct()


def _with_task_counts(entries: DataFrame) -> DataFrame:
    """Add the number of `tasks` to spread each key's comparisons over. A few hundred long lines can take minutes."""
    line_count = count("*")
    estimated_steps = (line_count - 1) * F.sum(F.pow("length", 2)) / 2
    tasks = (
        least(
            ceil(estimated_steps / _TASK_STEPS), line_count, _COPIED_LINES / line_count
        )
        .cast("int")
        .alias("tasks")
    )
    expensive_keys = materialize(
        entries.groupBy("key").agg(tasks).filter(col("tasks") > 1)
    )
    return lookup_join(
        entries, expensive_keys, ["key"], "left", row_id=["place"]
    ).fillna({"tasks": 1})


def _verified(undecided: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the `place` of each `undecided` entry that has an earlier near duplicate in `entries` with the same key.

    The semi join stops at the first match, so a cluster of near duplicates is never expanded into all its pairs. Pairs
    known to be candidates under a smaller key are skipped here. The character count filter rejects most lines that
    only share a phrase, without computing their edit distance.
    """
    key_list_cols = ("first_keys", "first_indexed")
    comparison_cols = (
        "place",
        "line",
        "length",
        "edits",
        "indexed",
        "counts",
        *key_list_cols,
    )
    smaller_keys = {
        name: F.filter(name, lambda key: key < col("key")) for name in key_list_cols
    }
    probes = undecided.select("key", "tasks", *comparison_cols).withColumns(
        smaller_keys
    )
    index = entries.select(
        "key", "tasks", *(col(name).alias(f"other_{name}") for name in comparison_cols)
    )
    id_cols = ("place", "other_place")
    skewed_keys = SkewedKeys(entries, ["key"])
    return probe_buckets(
        probes, index, id_cols, _repeats_other(), "left_semi", skewed_keys, col("tasks")
    ).select("place")


# Cached because building this expression takes thousands of JVM calls and every pass uses it.
@cache
def _repeats_other() -> Column:
    max_edits = least("edits", "other_edits")
    is_candidate = (col("other_place") < col("place")) & _is_candidate_pair()
    shares_smaller_key = arrays_overlap(
        "first_keys", "other_first_indexed"
    ) | arrays_overlap("first_indexed", "other_first_keys")
    return when(
        is_candidate & ~shares_smaller_key,
        within_any_limit(col("line"), col("other_line"), max_edits),
    ).eqNullSafe(True)
