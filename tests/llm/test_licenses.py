import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import rows
from tillhouse.llm import queries
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import align, scan_licenses


def collect_license_scan(spark, texts, **options):
    return (
        scan_licenses(create_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_align_returns_minimal_edits():
    edits = [("b", "x"), (None, "y"), ("g", None)]
    assert align(list("abcdefghij"), list("--axcdyefhij--")) == (2, 12, edits)
    assert align(["a"], []) == (0, 0, [("a", None)])


def test_compression_prefilter_accepts_every_template_at_any_offset(spark):
    rng = random.Random(1)
    cases = [
        (name, text, rng.choice([0, 1, 200]), rng.choice([0, 1, 200]))
        for name, text in TEMPLATES * 8
    ]
    texts = [
        f"{generate_text(n, before)} {text}. {generate_text(-n, after)}"
        for n, (_, text, before, after) in enumerate(cases)
    ]
    actual = [
        (row.licenses, [(notice.start, notice.differences) for notice in row.notices])
        for row in collect_license_scan(spark, texts)
    ]
    assert actual == [([name], [(before, [])]) for name, _, before, _ in cases]


def test_wording_disambiguates_licenses_with_similar_compression_scores(spark):
    wrapped, variant, other_version, negated, unrelated, multi_notice = (
        collect_license_scan(
            spark,
            [
                "/* LICENSED UNDER THE APACHE\r\n * License,   Version 2.0 */",
                "Distributed under the MIT license.",
                "Licensed under the Apache License, Version 1.1",
                "This Source Code Form is not subject to the terms of the Mozilla Public License, v. 2.0.",
                "She lost her driving license and asked for permission to appeal.",
                "All rights reserved. Licensed under CC BY-NC 4.0.",
            ],
        )
    )
    assert (wrapped.licenses, wrapped.notices[0].rank) == (["Apache-2.0"], 1)
    assert (variant.licenses, variant.notices[0].differences) == (
        ["MIT"],
        [("released", "distributed")],
    )
    assert (other_version.licenses, other_version.notices[0].differences) == (
        [],
        [("2", "1"), ("0", "1")],
    )
    assert (negated.licenses, negated.notices[0].differences) == ([], [(None, "not")])
    assert unrelated.notices == []
    assert [notice.license for notice in multi_notice.notices] == [
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
    ]


def test_full_license_texts_are_compared_to_the_end(spark):
    mit, bsd2, bsd3 = (
        max((text for name, text in TEMPLATES if name == license_id), key=len)
        for license_id in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
    )
    assert all(
        text.startswith("Redistribution and use in source and binary forms")
        for text in (bsd2, bsd3)
    )
    # The modified license texts are synthetic test data.
    cases = {
        bsd2: (["BSD-2-Clause"], [[]]),
        bsd3.replace(" 1.", " *")
        .replace(" 2.", " *")
        .replace(" 3.", " *"): (["BSD-3-Clause"], [[]]),
        bsd3.replace("holder nor", "owner nor"): (
            ["BSD-3-Clause"],
            [[("holder", "owner")]],
        ),
        bsd3.replace("must retain", "must not retain"): ([], [[(None, "not")]]),
        mit.replace("sell", "lend"): (["MIT"], [[("sell", "lend")]]),
        mit.replace("shall be", "shall not be"): ([], [[(None, "not")]]),
        mit.split(", including")[0]: (["MIT"], [[]]),
    }
    actual = [
        (row.licenses, [notice.differences for notice in row.notices])
        for row in collect_license_scan(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_detects_long_custom_template_and_reports_differences(spark):
    terms = f"{generate_text(1, 300)} permission {generate_text(2, 300)}"
    (row,) = collect_license_scan(
        spark,
        [f"{generate_text(3, 50)} {terms.replace(' permission', ' kind permission')}"],
        templates=[("Own", terms)],
    )
    assert (row.licenses, row.notices[0].differences) == (["Own"], [(None, "kind")])
    with pytest.raises(ValueError, match="Every template"):
        collect_license_scan(spark, [], templates=[("Own", "do as you like")])


def test_declared_licenses_finds_notices_in_sample_data(spark, sample_dir):
    license_phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = read_records(sample_dir, "documents")
    expected = {
        doc["doc_id"]: [
            name for name, phrase in license_phrases.items() if phrase in doc["text"]
        ]
        for doc in docs
    }
    assert (
        dict(rows(queries.declared_licenses(spark, sample_dir), "doc_id", "licenses"))
        == expected
    )


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    pairs = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (3, "other"),
        (None, notice),
        (4, f"{generate_text(1, 200_000)} {notice}"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, pairs), "licenses", "block", "template"
        )
    )
    assert Counter(
        (doc_id, *names) for doc_id, names in rows(result_df, "doc_id", "licenses")
    ) == Counter([(1,), (2,), (3, "MIT"), (3, "MIT"), (3,), (None, "MIT"), (4, "MIT")])


def test_empty_input_returns_no_rows(spark):
    assert collect_license_scan(spark, []) == []
