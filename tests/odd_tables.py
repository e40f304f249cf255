"""Small, low-cardinality random tables with frequent nulls, duplicates, ties and conflicts.

All data is synthetic, and much of it is deliberately malformed. Stored tables guarantee only unique keys
and non-null required columns; staged tables and feeds have no such guarantees.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillhouse.schemas import (
    ARRIVALS_SCHEMA,
    CUSTOMER_COLUMNS,
    FEED_COLUMNS,
    FEED_FILES_SCHEMA,
    WAREHOUSE_SCHEMAS,
    build_schema,
    string_columns,
)
from tillhouse.sources.datasets import STAGED_TABLES, STORED_TABLES

_TABLE_SCHEMAS = {
    "order_feed": build_schema(**string_columns("note", *reversed(FEED_COLUMNS))),
    "feed_files": FEED_FILES_SCHEMA,
    "feed_arrivals": ARRIVALS_SCHEMA,
    **{
        names[table]: schema
        for names in (STORED_TABLES, STAGED_TABLES)
        for table, schema in WAREHOUSE_SCHEMAS.items()
    },
}

# The last two customer names sort in opposite orders by code point and by UTF-16 code unit.
_TEXT_VALUES = {
    "customer_name": [
        "Ada Quill",
        "ADA QUILL",
        "Quill, Ada",
        "Bo Reed ",
        "",
        "Zo\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Zoe\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{GRINNING FACE}",
    ],
    "segment": ["Consumer", "Corporate", None],
    "state": ["Fenmark", None],
    "country": ["Orlia", "Tessia", None],
    "market": ["Illyx", "Norvale", "illyx", "Elsewhere", "", None],
    "region": ["Coast", None],
    "product_id": [
        "STA-PA-0000000001",
        "sta-pe-2",
        "GAD-3",
        "GAD-3 ",
        "X-GAD-4",
        "",
        "KIT-5",
        "KIT-6",
    ],
    "product_name": [
        "Pencil",
        "pencil",
        'Pad, 8" x 11"',
        "Two\nlines",
        "Lamp",
        "Urn",
        "Mug",
        "Hub",
        "",
        None,
    ],
    "category": ["Stationery", "Gadgets", None],
    "sub_category": ["Pens", "Paper", "Audio", "", None],
    "ship_mode": ["Ground", "ground", "Air", None],
    "order_priority": ["Normal", None],
}

_SAMPLE_DATES = [
    date(2019, 12, 25) + timedelta(days)
    for days in (0, 1, 2, 6, 7, 35, 36, 37, 66, 371, 372, 737, 738, 1110)
]
_BAD_DATES = [
    None,
    "",
    "2020-01-13",
    "13/1/2020",
    "2/30/2020",
    "1/2/20",
    "1/2/2020 ",
    "1-2/2020",
    "soon",
]
_AMOUNTS = ["0", "0", "10", "-10", "0.0001", "0.125", "33.3333", "99.9999"]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "1,648",
    "$5",
    "7d",
    "NaN",
    " 4.5\t",
    "1.2e1",
    ".2",
    "3.",
    "0.00005",
    "123456789012",
]


def _sample_text_values(rng, *columns):
    return {name: rng.choice(_TEXT_VALUES[name]) for name in columns}


def _inject_nulls(rng, record, null_rate):
    return {
        name: None if rng.random() < null_rate else value
        for name, value in record.items()
    }


def _inject_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 8)


def _generate_date_string(rng):
    day = rng.choice(_SAMPLE_DATES) + timedelta(rng.choice([0, 0, 400]))
    valid_dates = [f"{day.month}/{day.day}/{day.year}", f"{day:%d-%m-%Y}"]
    return rng.choice(_BAD_DATES if rng.random() < 0.1 else valid_dates)


def _generate_feed_line(rng):
    numeric_columns = ("sales", "quantity", "discount", "profit", "shipping_cost")
    line = {
        "order_id": f"O-{rng.randrange(60)}",
        "order_date": _generate_date_string(rng),
        "ship_date": _generate_date_string(rng),
        **_sample_text_values(rng, *_TEXT_VALUES),
        **{name: rng.choice(_AMOUNTS + _EDGE_CASE_AMOUNTS) for name in numeric_columns},
    }
    if rng.random() < 0.1:
        line["product_id"] = f"NEW-{rng.randrange(3)}"
    return _inject_nulls(rng, line, 0.04)


def _generate_date_dimension():
    days = (
        _SAMPLE_DATES[0] + timedelta(offset)
        for offset in range((_SAMPLE_DATES[-1] - _SAMPLE_DATES[0]).days + 1)
    )
    return [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "day": day.day,
            "month": day.month,
            "month_name": f"{day:%B}",
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "weekday": day.weekday(),
            "weekday_name": f"{day:%A}",
            "is_weekend": day.weekday() > 4,
        }
        for day in days
        if day != _SAMPLE_DATES[3]
    ]


def _generate_customers(rng):
    unique_customers = dict.fromkeys(
        tuple(_sample_text_values(rng, *CUSTOMER_COLUMNS).items()) for _ in range(60)
    )
    return [
        {"customer_key": key, **dict(items)}
        for key, items in zip(rng.sample(range(70), 60), unique_customers)
    ]


def _generate_product_versions(rng):
    versions = [
        (product_id, start_date)
        for product_id in _TEXT_VALUES["product_id"]
        for start_date in rng.sample(_SAMPLE_DATES, rng.choice([1, 2, 6]))
    ]
    return [
        {
            "product_key": key,
            "product_id": product_id,
            **_sample_text_values(rng, "product_name", "category", "sub_category"),
            "start_date": start_date,
            "end_date": rng.choice([None, None, start_date, *_SAMPLE_DATES[::3]]),
            "is_current": rng.random() < 0.6,
        }
        for key, (product_id, start_date) in zip(
            rng.sample(range(len(versions) + 3), len(versions)), versions
        )
    ]


def _generate_facts(rng, num_product_keys):
    def generate_fact():
        amount_columns = ("sales", "discount", "profit", "shipping_cost")
        nullable_fields = {
            "ship_date_key": int(f"{rng.choice(_SAMPLE_DATES):%Y%m%d}"),
            "quantity": rng.randrange(-1, 4),
            **{name: Decimal(rng.choice(_AMOUNTS)) for name in amount_columns},
            **_sample_text_values(rng, "ship_mode", "order_priority"),
        }
        nullable_fields["profit"] *= rng.choice([1, -1])
        return _inject_nulls(rng, nullable_fields, 0.25) | {
            "order_id": rng.choice(
                ["", "huge", "huge", f"O-{rng.randrange(80)}", f"o-{rng.randrange(80)}"]
            ),
            "date_key": int(f"{rng.choice(_SAMPLE_DATES):%Y%m%d}"),
            "customer_key": rng.randrange(70),
            "product_key": rng.randrange(num_product_keys),
        }

    facts = _inject_duplicates(rng, [generate_fact() for _ in range(240)])
    return [
        {"fact_key": key, **fact}
        for key, fact in zip(rng.sample(range(1_000), len(facts)), facts)
    ]


def write_data_dir(data_dir, tables):
    """Write each table to the data directory as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
