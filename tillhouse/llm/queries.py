"""Queries that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) for a subset of
the documents, `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2

from tillhouse.llm import mixing, pieces, quality
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.site_templates import extract_main_text
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.texts import digest, utf8, word_count
from tillhouse.llm.top_k import quantise, top_k
from tillhouse.sources.datasets import table_path
from tillhouse.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_path() -> str:
    """Return the default SentencePiece model path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plan_production_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with source weights cycling 3, 1, 2 and at most two copies."""
    return mixing.plan_mix(
        doc_sizes,
        mixing.compute_source_targets(
            doc_sizes, weights=(3, 1, 2), scale=1.5, max_copies=2
        ),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, with the location and wording differences of every notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site template boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the rules calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(quality.measure(docs).drop("text"))
    calibration = quality.calibrate(
        quality.with_labels(metrics, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.judge(metrics, calibration).select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (linked at Hamming distance <= 3)."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing one edit per 20 characters."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicated spans of 35 or more words and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, model_path or piece_model_path())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with vectors quantised to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size, co-locating identical texts."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8()).cast("long") + 8).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        digest(utf8()).alias("digest"),
    )
    sharded = assign_shards(
        materialize(doc_sizes),
        col("digest"),
        col("size"),
        shards=24,
        order_by=["doc_id"],
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix = mixing.with_copies(doc_sizes, plan_production_mix(doc_sizes))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
