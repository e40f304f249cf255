"""Tests for the CSV reader and the three jobs that use it."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest

from tests.support import collect_multiset, make_order_line, recorded_stages, settings
from tillhouse.jobs import full_load
from tillhouse.sources.csv_files import NULL_MARKERS, read_csv_files
from tillhouse.streaming import csv_landing
from tillhouse.streaming.runner import read_appended_rows

COLUMNS = ["a", "b", "c"]
BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def records(spark, tmp_path):
    def write_and_read(files, **options):
        for name, content in files.items():
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        # Use 64-byte input splits so that split boundaries fall inside records and quoted fields.
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "64",
                "spark.sql.files.maxPartitionNum": "16",
            },
        ):
            return collect_multiset(
                read_csv_files(spark, str(tmp_path), COLUMNS, **options)
            )

    return write_and_read


def test_maps_columns_by_each_files_header(records):
    files = {
        "plain.csv": "a,b,c\n1,2,3\n1,2,3\n",
        "turned.csv": f'{BOM}"c","extra","a","b"\r\n"3","x","1","2"',
        "narrow.csv": f"{BOM}b\n2\n",
        "header only.csv": "a,b,c",
        "empty.csv": "",
    }
    assert records(files) == {
        ("plain.csv", "1", "2", "3"): 2,
        ("turned.csv", "1", "2", "3"): 1,
        ("narrow.csv", None, "2", None): 1,
    }


def test_preserves_quoted_text(records):
    content = 'a,b,c\r\n"8"" x 11"", red","one\r\n\r\ntwo\n"," \\ "\r\n"""",#x, y \r\n'
    assert records({"f.csv": content}) == Counter(
        [
            ("f.csv", '8" x 11", red', "one\r\n\r\ntwo\n", " \\ "),
            ("f.csv", '"', "#x", " y "),
        ]
    )


def test_skips_empty_lines_but_keeps_records_with_missing_or_extra_fields(records):
    content = "\n\r\na,b,c\n\n1\r\n\r\n1,2,3,4\n,,\n \na,b,c\n\n"
    expected = [
        ("1", None, None),
        ("1", "2", "3"),
        (None, None, None),
        (" ", None, None),
        ("a", "b", "c"),
    ]
    assert records({"f.csv": content}) == Counter(
        ("f.csv", *record) for record in expected
    )


def test_parses_quoted_and_unquoted_null_markers_as_null(records):
    content = "a,b,c\n" + "".join(
        f'{marker},"{marker}",{marker} \n' for marker in NULL_MARKERS
    )
    assert records({"f.csv": content}) == Counter(
        ("f.csv", None, None, f"{marker} ") for marker in NULL_MARKERS
    )


def test_preserves_special_characters_in_file_names(records):
    name = "north + south [50%25] caf\N{LATIN SMALL LETTER E WITH ACUTE}.csv"
    assert records({name: "a,b,c\n1,2,3\n"}) == {(name, "1", "2", "3"): 1}


def test_reads_compressed_files(records):
    compressed = gzip.compress(b'a,b,c\n1,"two\nlines",3\n')
    assert records({"f.csv.gz": compressed}) == {
        ("f.csv.gz", "1", "two\nlines", "3"): 1
    }


def test_does_not_truncate_long_fields(records):
    text = 'say "hi",\n' * 50_000
    content = 'a,b,c\n1,"' + text.replace('"', '""') + '",3\n'
    assert records({"f.csv": content}) == {("f.csv", "1", text, "3"): 1}


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_random_files_round_trip(records, seed):
    rng = random.Random(seed)
    fragments = [
        "x",
        "yz",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "\N{SNOWMAN}",
        "\N{GRINNING FACE}",
        "long " * 20,
    ]
    fragments += ["\t", "\0", "#", "'", "\N{LINE SEPARATOR}", "\uffff"]
    files, expected = {}, Counter()
    for file_index in range(12):
        header = rng.sample([*COLUMNS, "note"], 4)
        content = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            content, header, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for _ in range(rng.randrange(20)):
            record = {
                name: "".join(rng.choices(fragments, k=rng.randrange(5)))
                for name in header
            }
            writer.writerow(record)
            expected[
                f"{file_index}.csv", *(record[name] or None for name in COLUMNS)
            ] += 1
        files[f"{file_index}.csv"] = rng.choice(["", BOM]) + content.getvalue()
    assert records(files) == expected


def test_csv_text_inside_quoted_field_is_not_parsed_as_record(records):
    content = 'a,b,c\n1,"see\n7,8,9\nthere",3\n7,8,9\n'
    assert records({"f.csv": content}) == Counter(
        [("f.csv", "1", "see\n7,8,9\nthere", "3"), ("f.csv", "7", "8", "9")]
    )


def test_first_row_is_header_even_if_it_resembles_data(records):
    assert records({"f.csv": "x,b,c\n1,2,3\n"}) == {("f.csv", None, "2", "3"): 1}


def test_quoted_carriage_return_is_not_a_line_terminator(records):
    assert records({"f.csv": 'a,b,c\r\n1,2,"3\r"\r\n"\r",2,3\r\n'}) == Counter(
        [("f.csv", "1", "2", "3\r"), ("f.csv", "\r", "2", "3")]
    )


@pytest.mark.parametrize("extra", [1, 2, 3, 4, 2_000])
def test_reads_headers_with_any_column_count(records, extra):
    files = {
        "wide.csv": f"{',' * extra}a,b,c\r\n{',' * extra}1,2,3\r\n",
        "narrow.csv": "a\n1\n",
    }
    assert records(files) == Counter(
        [("wide.csv", "1", "2", "3"), ("narrow.csv", "1", None, None)]
    )


def test_quote_in_unquoted_field_is_literal_text(records):
    # The inch marks deliberately violate the CSV quoting rules.
    assert records({"f.csv": 'a,b,c\n1,9" nail,3\n4,pad 8",6\n'}) == Counter(
        [("f.csv", "1", '9" nail', "3"), ("f.csv", "4", 'pad 8"', "6")]
    )


def test_file_without_multiline_fields_can_be_split_across_tasks(spark, records):
    content = f"{BOM}c,a\r\n" + '"x,y",1\r\n' * 200 + "c,a\r\n"
    with recorded_stages(spark) as stages:
        actual = records({"f.csv": content}, split_files=True)
    assert actual == {("f.csv", "1", None, "x,y"): 200, ("f.csv", "a", None, "c"): 1}
    assert max(next(iter(stages))["scanned"]) < 50


@pytest.mark.parametrize("count", [1, 10_000], ids=["kilobytes", "40 MB"])
def test_all_jobs_parse_edge_case_file_consistently_at_any_size(spark, tmp_path, count):
    record = {'"two\nlines' + ", and" * 100 + '"': "x" * 3_500}
    record |= {f"extra{i}": "x" for i in range(179)} | make_order_line(
        product_name='9" nail'
    )
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    (source_dir / "f.csv").write_text(
        ",".join(record) + "\n" + (",".join(record.values()) + "\n") * count
    )

    csv_landing.start_csv_ingest(
        spark, str(source_dir), f"{tmp_path}/stream"
    ).awaitTermination()
    streamed_df = read_appended_rows(
        spark, f"{tmp_path}/stream", "order_lines", csv_landing.ORDER_LINES_SCHEMA
    )
    warehouse = full_load.run_etl(
        spark, str(source_dir), f"{tmp_path}/store"
    ).release.warehouse()
    loaded_df = warehouse.fact_orders.join(warehouse.dim_product_scd2, "product_key")
    for lines_df in (
        streamed_df,
        loaded_df,
        full_load.ingest_csv(spark, str(source_dir), f"{tmp_path}/table"),
    ):
        assert collect_multiset(lines_df, "product_name", "order_priority") == {
            ('9" nail', "Normal"): count
        }
