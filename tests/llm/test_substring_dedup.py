import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, duck, rows
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.texts import WORD_PATTERN

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_substring_dedup(docs, k):
    tokenized_docs = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text or ""))) for doc_id, text in docs
    ]
    ngram_counts = Counter(
        words[i : i + k]
        for _, words in tokenized_docs
        for i in range(len(words) - k + 1)
    )
    for doc_id, words in tokenized_docs:
        removed = {
            i + offset
            for i in range(len(words) - k + 1)
            if ngram_counts[words[i : i + k]] > 1
            for offset in range(k)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize(("k", "vocabulary"), [(1, 3_000), (4, 9), (11, 2), (35, 50)])
def test_overlapping_span_removal_matches_brute_force(
    without_broadcasts, k, vocabulary
):
    rng = random.Random(k)

    def generate_words(max_words):
        return [
            f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, max_words))
        ]

    passages = [generate_words(4 * k) for _ in range(6)]

    def generate_span():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randint(0, k) :],
                passage[:-2],
                generate_words(2 * k),
                generate_words(3) * (k // 2 + 1),
            ]
        )

    texts = [
        " ".join(word for _ in range(rng.randint(0, 4)) for word in generate_span())
        for _ in range(80)
    ]
    docs = list(enumerate(texts + texts[:5]))
    cleaned_df = remove_repeated_spans(create_documents_df(without_broadcasts, docs), k)
    assert collect_multiset(cleaned_df, *RESULT_COLUMNS) == Counter(
        brute_force_substring_dedup(docs, k)
    )


def test_repeated_passages_query_matches_brute_force_and_duckdb(spark, sample_dir):
    expected = brute_force_substring_dedup(
        [(doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")],
        35,
    )
    actual = queries.repeated_passages(spark, sample_dir).orderBy("doc_id").collect()
    expected_hashed = sorted(
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    )
    assert [row[:4] for row in actual] == expected_hashed
    duckdb_rows = (
        duck(sample_dir)
        .cursor()
        .sql(f"{duckdb_sql.REPEATED_PASSAGES} ORDER BY 1")
        .fetchall()
    )
    assert [tuple(row.asDict(recursive=True).values()) for row in actual] == duckdb_rows


def test_handles_edge_case_rows(spark):
    shared_span = generate_text(1, 35)
    short_span = generate_text(2, 34)
    duplicate_doc = (9, generate_text(3, 40))
    long_text = f"{generate_text(4, 50_000)}\n{shared_span}\t{generate_text(5, 10)}"
    texts = [
        None,
        "",
        " \n",
        "a " * 35,
        "b " * 36,
        long_text,
        shared_span,
        f"x {short_span} y",
        f"z {short_span} v",
    ]
    docs = [*enumerate(texts), duplicate_doc, duplicate_doc, (None, "no  id")]
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(
            create_documents_df(spark, docs), "n_words", "spans", "copies"
        )
    )
    assert collect_multiset(cleaned_df, *RESULT_COLUMNS) == Counter(
        brute_force_substring_dedup(docs, 35)
    )
    assert rows(cleaned_df.filter("doc_id = 5"), "removed_spans", "digest") == [
        ([(50_000, 50_035)], "digest")
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
