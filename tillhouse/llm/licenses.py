"""Detect license notices by conditional compression and confirm them by word-level alignment.

A block that contains a template's text compresses much better with that template as its dictionary, which gives a
cheap ranking. Licenses that differ by one word compress similarly, so the candidates are then aligned with the block.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.license_templates import (
    CUE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
)
from tillhouse.llm.texts import bounded_batches, document_key
from tillhouse.operators.joins import null_safe_join

_ALIGNMENT_SCHEMA = (
    "start int, end int, differences array<struct<expected string, found string>>"
)


@shields_other_columns
def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_reduction: float = 0.25,
    max_differences: float = 0.25,
) -> DataFrame:
    """Add the sorted `licenses` declared in each row's `text`, and its `notices` in text order.

    `templates` holds (license name, text) pairs. Words are runs of letters and digits, compared in lower case, so
    punctuation, line breaks and comment markers are ignored. A template is a candidate for a block if, used as a
    compression dictionary, it saves at least `min_reduction` times the bytes it saves on its own text. It produces a
    notice if the fraction of its words that differ is at most `max_differences`.

    Each notice has a `license`, word offsets `start` and `end` (zero-based, end exclusive), a `reduction`, a `rank`
    among the block's candidates, and its `differences` from the template. It is `confirmed`, and included in
    `licenses`, unless a difference involves a number, a negation or a license name. When notices overlap, only the
    best is kept: confirmed first, then by matched words, then by name. Only the most complete match for each license
    is considered, so an intact opening clause cannot mask later changes.

    Null and empty texts have no licenses or notices. Texts are never truncated, duplicate rows all receive the
    result, and existing `licenses` and `notices` columns are overwritten.
    """
    names = [name for name, _ in templates]
    wordings = [_tokenize(text) for _, text in templates]
    if not templates or not all(
        any(word.startswith(CUE_KEYWORDS) for word in tokens) for tokens in wordings
    ):
        raise ValueError(
            f"Every template needs a word that starts with one of {CUE_KEYWORDS}."
        )
    key_cols = list(document_key())
    keyed_df = docs.withColumns(document_key())
    reaches = [int(len(tokens) * (1 + max_differences)) for tokens in wordings]

    blocks_df = _extract_candidate_blocks(
        keyed_df.select(*key_cols, "text"), max(reaches)
    )
    rank_templates = partial(
        _select_best_templates,
        wordings=wordings,
        reaches=reaches,
        min_reduction=min_reduction,
    )
    schema = StructType(
        [
            *blocks_df.schema,
            *StructType.fromDDL("template int, reduction double, rank int"),
        ]
    )
    aligned_df = blocks_df.mapInArrow(rank_templates, schema).withColumn(
        "match", _make_alignment_udf(wordings)("template", "block")
    )

    template_length = lit([len(tokens) for tokens in wordings])[col("template")]
    differences = col("match.differences")
    distinguishing_pattern = "|".join(
        sorted(DISTINGUISHING_WORDS.union(*map(_tokenize, names)))
    )
    changed_words = array_compact(concat(differences["expected"], differences["found"]))
    notices_df = aligned_df.where(
        size(differences) <= max_differences * template_length
    ).select(
        *key_cols,
        (col("offset") + col("match.start")).alias("start"),
        (col("offset") + col("match.end")).alias("end"),
        lit(names)[col("template")].alias("license"),
        (
            ~exists(
                changed_words,
                lambda word: word.rlike(rf"\d|^(?:{distinguishing_pattern})$"),
            )
        ).alias("confirmed"),
        (template_length - size(differences)).alias("matched_words"),
        "reduction",
        "rank",
        differences,
    )
    doc_notices = coalesce("_notices", array())
    licenses = array_sort(
        array_distinct(
            F.filter(doc_notices, lambda notice: notice["confirmed"])["license"]
        )
    )
    joined_df = null_safe_join(
        keyed_df, _select_best_notices(notices_df, key_cols), key_cols, "left"
    )
    return joined_df.withColumns({"licenses": licenses, "notices": doc_notices}).drop(
        "_text_hash", "_notices"
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _extract_candidate_blocks(docs: DataFrame, radius: int) -> DataFrame:
    """Return one row per `cue` keyword, with the `block` of words within `radius` of it and its start `offset`."""
    cue_pattern = "|".join(CUE_KEYWORDS)
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    tokenized_df = docs.where(col("text").rlike(f"(?i){cue_pattern}")).select(
        "*", evaluate_once_per_row(words.alias("words"))
    )
    cue_positions = array_compact(
        transform("words", lambda word, i: when(word.rlike(f"^(?:{cue_pattern})"), i))
    )

    def build_block(cue_position):
        offset = greatest(cue_position - radius, lit(0))
        text = array_join(
            F.slice("words", offset + 1, cue_position + radius + 1 - offset), " "
        )
        return struct(
            cue_position.alias("cue"), offset.alias("offset"), text.alias("block")
        )

    return tokenized_df.select(
        *docs.drop("text").columns, inline(transform(cue_positions, build_block))
    )


def _select_best_templates(
    batches: Iterable[pa.RecordBatch],
    wordings: list[list[str]],
    reaches: list[int],
    min_reduction: float,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and candidate template, trimming the block to that template's radius in `reaches`."""
    # Use the shortest match length so that even a three-word notice is detected.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, search_log=4
    )
    texts = [" ".join(tokens).encode() for tokens in wordings]
    baseline_compressor = zstandard.ZstdCompressor(compression_params=params)
    dictionaries = (
        zstandard.ZstdCompressionDict(
            text.center(len(text) + 16), zstandard.DICT_TYPE_RAWCONTENT
        )
        for text in texts
    )
    template_compressors = [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        for dictionary in dictionaries
    ]

    def compute_bytes_saved(template_id: int, text: bytes) -> int:
        # Very short input would be stored uncompressed; padding makes every block worth compressing.
        padded = text + bytes(64)
        return len(baseline_compressor.compress(padded)) - len(
            template_compressors[template_id].compress(padded)
        )

    reference_savings = [
        max(compute_bytes_saved(template_id, text), 1)
        for template_id, text in enumerate(texts)
    ]

    def score_templates(
        cue_position: int, offset: int, block: str
    ) -> Iterator[tuple[float, int, int, str]]:
        words = block.split(" ")
        for template_id, radius in enumerate(reaches):
            start = max(cue_position - offset - radius, 0)
            context = " ".join(words[start : cue_position - offset + radius + 1])
            yield compute_bytes_saved(
                template_id, context.encode()
            ) / reference_savings[template_id], template_id, offset + start, context

    for batch in bounded_batches(batches, "block"):
        rows = []
        for row in batch.to_pylist():
            candidates = (
                match
                for match in score_templates(row["cue"], row["offset"], row["block"])
                if match[0] >= min_reduction
            )
            for rank, match in enumerate(sorted(candidates, reverse=True), 1):
                rows.append(
                    row
                    | dict(
                        zip(("reduction", "template", "offset", "block"), match),
                        rank=rank,
                    )
                )
        extra_fields = pa.schema(
            {"template": pa.int32(), "reduction": pa.float64(), "rank": pa.int32()}
        )
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *extra_fields])
        )


def _make_alignment_udf(wordings: list[list[str]]):
    arrow_type = to_arrow_type(StructType.fromDDL(_ALIGNMENT_SCHEMA))

    @arrow_udf(_ALIGNMENT_SCHEMA)
    def align_blocks(templates: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(templates.to_pylist(), blocks.to_pylist())
        return pa.array(
            [
                align(wordings[template_id], block.split(" "))
                for template_id, block in pairs
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so Spark does not inline it into the downstream filter and evaluate it twice.
    return align_blocks.asNondeterministic()


def align(
    template: list[str], words: list[str]
) -> tuple[int, int, list[tuple[str | None, str | None]]]:
    """Return the span of `words` with the fewest word edits from `template`, and those edits as (expected, found)."""
    word_array = np.array(words, object)
    positions = np.arange(len(words) + 1)
    costs = np.zeros(
        (len(template) + 1, len(words) + 1), np.min_scalar_type(-len(template) - 2)
    )
    for row, expected in enumerate(template, 1):
        partial_costs = np.minimum(
            costs[row - 1, :-1] + (word_array != expected), costs[row - 1, 1:] + 1
        )
        costs[row] = (
            np.minimum.accumulate(np.append(row, partial_costs) - positions) + positions
        )
    # Break ties by the last end position, so a changed final word is reported as a substitution, not a deletion.
    end = len(words) - int(costs[-1, ::-1].argmin())
    row, column, edits = len(template), end, []
    while row:
        expected = template[row - 1]
        actual = words[column - 1] if column else None
        if column and costs[row, column] == costs[row - 1, column - 1] + (
            expected != actual
        ):
            row, column = row - 1, column - 1
        elif costs[row, column] == costs[row - 1, column] + 1:
            row, actual = row - 1, None
        else:
            column, expected = column - 1, None
        if expected != actual:
            edits.append((expected, actual))
    return column, end, edits[::-1]


def _select_best_notices(notices_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collect the best notice from each group of overlapping notices into a `_notices` array per document."""
    doc_window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = notices_df.withColumn(
        "opening", when(col("start") >= coalesce(prev_max_end, lit(0)), col("start"))
    )
    notice = struct(*notices_df.drop(*key_cols).columns)
    sort_key = struct(
        ~col("confirmed"), -col("matched_words"), "license", -col("reduction"), notice
    )
    overlap_groups_df = flagged_df.withColumn(
        "chain", F.max("opening").over(doc_window)
    )
    is_longest_match = col("matched_words") == F.max("matched_words").over(
        Window.partitionBy(*key_cols, "chain", "license")
    )
    candidates_df = overlap_groups_df.withColumn("fullest", is_longest_match).where(
        "fullest"
    )
    best_df = candidates_df.groupBy(*key_cols, "chain").agg(
        min_by(notice, sort_key).alias("notice")
    )
    return best_df.groupBy(*key_cols).agg(
        sort_array(collect_list("notice")).alias("_notices")
    )
