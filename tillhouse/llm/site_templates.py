"""Extract the main text of web pages by removing element subtrees that repeat across a host's pages."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.functions.evaluation import evaluate_once_per_row
from tillhouse.llm.columns import shields_other_columns
from tillhouse.llm.page_outline import parse_outline
from tillhouse.llm.texts import bounded_batches
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_OUTLINE_SCHEMA = """blocks array<struct<text string, furniture boolean, beside_main boolean>>,
    subtrees array<struct<hash long, first int, end int, beside_main boolean>>, signature long,
    layouts array<long>"""

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


@shields_other_columns
def extract_main_text(
    pages: DataFrame,
    min_pages: int = 5,
    min_share: float = 0.8,
    min_share_beside: float = 0.01,
) -> DataFrame:
    """Replace each page's `html` with `text`: its main content blocks in order, separated by blank lines.

    A subtree is removed as template content if it appears on at least `min_pages` pages and on at least `min_share`
    of the pages with the same `url` host, or the same layout within that host. The default share is high so that
    widely quoted passages are retained. Pages with identical main text are counted once.

    Markup rules apply regardless of host size. Blocks marked as boilerplate (comments, ads, etc.) are removed even
    if they never repeat, as is everything outside a declared article except a marked lead paragraph. Outside the
    article, `min_share_beside` only affects which blocks are counted as template blocks.

    Returns every row, including duplicates, with `n_blocks` (before any removal) and `n_template_blocks` (removed
    as template content). These and `text` overwrite columns of the same name; other columns pass through. Null or
    empty HTML yields empty text. A page with no host is treated as its own site. Pages are never truncated.
    """
    if min_pages < 2 or not 0 < min_share_beside <= min_share <= 1:
        raise ValueError(
            "min_pages must be at least 2, and 0 < min_share_beside <= min_share <= 1."
        )
    with_host = pages.withColumn(
        "_host", nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    )
    parsed = materialize(
        _with_outlines(with_host.withColumn("html", make_valid_utf8("html"))),
        compact=True,
    )
    share_threshold = when(col("beside_main"), min_share_beside).otherwise(min_share)
    templates = materialize(_detect_templates(parsed, min_pages, share_threshold))
    enriched = parsed
    template_cols = ("_of_host", "_of_markup", "_of_frame")
    for name, group_key in zip(template_cols, _page_group_keys()):
        group_keys = parsed.select(group_key.alias("_group"))
        enriched = lookup_join(
            enriched.withColumn("_group", group_key),
            templates,
            ["_group"],
            "left",
            sample_from=group_keys,
        )
        enriched = enriched.withColumnRenamed("_template", name)

    blocks = col("_blocks")
    subtrees = col("_subtrees")
    template_hashes = concat(*(coalesce(name, array()) for name in template_cols))
    enriched = enriched.select(
        "*",
        evaluate_once_per_row(
            array_intersect(subtrees["hash"], template_hashes).alias("_found")
        ),
    )
    template_subtrees = F.filter(
        subtrees, lambda subtree: array_contains("_found", subtree["hash"])
    )
    removed_indices = flatten(
        transform(
            template_subtrees,
            lambda subtree: sequence(subtree["first"], subtree["end"] - 1),
        )
    )
    retained_indices = array_except(transform(blocks, lambda _, i: i), removed_indices)
    enriched = enriched.select(
        "*",
        evaluate_once_per_row(
            transform(retained_indices, lambda i: blocks[i]).alias("_left")
        ),
    )

    def is_main_content(block: Column) -> Column:
        return ~block["furniture"] & ~block["beside_main"]

    return enriched.withColumns(
        {
            "text": array_join(F.filter("_left", is_main_content)["text"], "\n\n"),
            "n_blocks": size(blocks),
            "n_template_blocks": size(blocks) - size("_left"),
        }
    ).drop(
        "_host",
        "_blocks",
        "_subtrees",
        "_signature",
        "_layouts",
        "_group",
        *template_cols,
        "_found",
        "_left",
    )


def _with_outlines(pages: DataFrame) -> DataFrame:
    outline_type = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(outline_type)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "html"):
            outlines = [
                vars(parse_outline(html or "")) for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "_outline", pa.array(outlines, arrow_type)
            )

    parsed = pages.mapInArrow(
        parse_batches,
        StructType(list(pages.drop("html").schema)).add("_outline", outline_type),
    )
    return parsed.withColumns(
        {f"_{name}": col("_outline")[name] for name in outline_type.names}
    ).drop("_outline")


def _page_group_keys() -> list[Column]:
    """Return the grouping keys for counting subtrees: the page's host and each of its layouts within that host."""
    host, layouts = col("_host"), col("_layouts")
    layout_keys = (lit(0), layouts[0], layouts[1])
    return [
        when(isnotnull(host) & isnotnull(key), xxhash64(host, key))
        for key in layout_keys
    ]


def _detect_templates(
    parsed: DataFrame, min_pages: int, min_share: Column
) -> DataFrame:
    """Return the template subtree hashes (`_template`) for each `_group` that has any.

    The number of hashes per group is bounded by subtrees per page divided by `min_share`, regardless of page count.
    """
    group_key = explode(array_compact(array(*_page_group_keys()))).alias("_group")
    pages = parsed.select(group_key, "_signature", "_subtrees")
    page_count = count_distinct("_signature")
    group_sizes = (
        pages.groupBy("_group")
        .agg(page_count.alias("group_pages"))
        .where(col("group_pages") >= min_pages)
    )
    group_sizes = materialize(group_sizes)
    subtree_counts = pages.select("_group", "_signature", inline("_subtrees")).groupBy(
        "_group", "hash", "beside_main"
    )
    subtree_counts = subtree_counts.agg(page_count.alias("pages")).where(
        col("pages") >= min_pages
    )
    frequent_subtrees = lookup_join(
        subtree_counts, group_sizes, ["_group"], sample_from=pages, row_id=["hash"]
    )
    template_subtrees = frequent_subtrees.where(
        col("pages") >= min_share * col("group_pages")
    )
    return template_subtrees.groupBy("_group").agg(
        collect_list("hash").alias("_template")
    )
