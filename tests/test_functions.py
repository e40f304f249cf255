from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tests import support
from tests.support import rows, table
from tillhouse.functions.measures import rounded_ratio
from tillhouse.functions.names import name_key
from tillhouse.functions.parsing import parse_date, parse_decimal, parse_whole_number

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)

# These malformed values are synthetic test data.
INVALID_DATES = [
    None,
    "",
    "2015-01-13",
    "13/1/2015",
    "1-13-2015",
    "2/30/2015",
    "2/29/2015",
    "29-02-1900",
    "0/1/2015",
    "1/0/2015",
    "1/2/0000",
    "1/2/15",
    "1/2/02015",
    "001/2/2015",
    "+1/2/2015",
    "1/2-2015",
    "1-2/2015",
    "1.2.2015",
    "1//2015",
    "1/2/2015 10:00",
    "1/2/2015T",
    " 1/2/2015",
    "1/2/2015 ",
    "1/2/2015\n",
    "1/ 2/2015",
    "\N{ARABIC-INDIC DIGIT ONE}/2/2015",
]

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-",
    "+-1",
    "1 2",
    "1,648",
    "1_000",
    "$5",
    "10%",
    "7d",
    "7f",
    "0x10",
    "(4.5)",
    "1.2.3",
    "e5",
    "1e",
    "1e1.5",
    "NaN",
    "Infinity",
    "-inf",
    "\x005",
    "5\x1f",
    "\N{NO-BREAK SPACE}5",
    "\N{FULLWIDTH DIGIT FIVE}",
    "1.\N{ARABIC-INDIC DIGIT ONE}",
]


def apply_parser(spark, parser, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(rows(df.select("text", parser(col("text")))))


def parse_sales(text):
    return parse_decimal(text, DecimalType(12, 4))


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parse_date_infers_format_from_separator(spark, zone):
    expected = {
        "1/2/2015": date(2015, 1, 2),
        "01/02/2015": date(2015, 1, 2),
        "01-02-2015": date(2015, 2, 1),
        "13-1-2015": date(2015, 1, 13),
        "2/29/2000": date(2000, 2, 29),
        "12/30/2011": date(2011, 12, 30),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        "31-12-9999": date(9999, 12, 31),
    }
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_parser(spark, parse_date, expected) == expected


def test_invalid_dates_parse_to_null(spark):
    assert apply_parser(spark, parse_date, INVALID_DATES) == dict.fromkeys(
        INVALID_DATES
    )


@pytest.mark.parametrize("parse", [parse_sales, parse_whole_number])
def test_invalid_numbers_parse_to_null(spark, parse):
    assert apply_parser(spark, parse, INVALID_NUMBERS) == dict.fromkeys(INVALID_NUMBERS)


def test_parse_decimal_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        ".2": Decimal("0.2"),
        "3.": 3,
        "+7": 7,
        " \t4.5\r\n": Decimal("4.5"),
        "1.2e3": 1200,
        "12E-1": Decimal("1.2"),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.00004" + "9" * 60: 0,
        "0" * 60 + "1": 1,
        "99999999.99994": Decimal("99999999.9999"),
        "99999999.99995": None,
        "123456789": None,
        "0e999": 0,
        "1e-999999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert apply_parser(spark, parse_sales, expected) == expected


def test_parse_whole_number_never_truncates(spark):
    expected = {
        "3": 3,
        " -3 ": -3,
        "3.0": 3,
        "3.": 3,
        "1e1": 10,
        "2.5e1": 25,
        "100e-2": 1,
        "0.0e-5": 0,
        "2147483647": 2**31 - 1,
        "-2147483648.0": -(2**31),
        "2147483648": None,
        "3e9": None,
        "2.5": None,
        "15e-1": None,
        "1e-400": None,
        "3." + "0" * 60 + "1": None,
    }
    assert apply_parser(spark, parse_whole_number, expected) == expected


@hypothesis_settings
@given(st.lists(st.text("0015.9eE+- ", max_size=7), min_size=50, max_size=200))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    def to_decimal(text):
        try:
            return Decimal(text.strip())
        except ArithmeticError:
            return None

    def to_amount(value):
        if value is None or abs(value) >= 10**8:
            return None
        return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)

    def to_quantity(value):
        return (
            value
            if value is not None
            and abs(value) < 2**31
            and value == value.to_integral_value()
            else None
        )

    with localcontext(prec=60):
        assert apply_parser(spark, parse_sales, texts) == {
            text: to_amount(to_decimal(text)) for text in texts
        }
        assert apply_parser(spark, parse_whole_number, texts) == {
            text: to_quantity(to_decimal(text)) for text in texts
        }


def compute_ratios(spark, pairs):
    df = table(spark, "top decimal(22,4), bottom decimal(22,4)", pairs)
    return [
        value for (value,) in rows(df.select(rounded_ratio(col("top"), col("bottom"))))
    ]


def test_rounded_ratio_rounds_down_just_below_half(spark):
    large_denominator = Decimal(2 * 10**17)
    midpoint = large_denominator / 200
    pairs = [
        (midpoint, large_denominator),
        (-midpoint, large_denominator),
        (midpoint - Decimal("0.0001"), large_denominator),
    ]
    assert compute_ratios(spark, pairs) == [Decimal("0.01"), Decimal("-0.01"), 0]


def test_rounded_ratio_is_null_for_zero_divisor_or_null_input(spark):
    assert (
        compute_ratios(
            spark, [(Decimal(1), Decimal(0)), (Decimal(1), None), (None, Decimal(1))]
        )
        == [None] * 3
    )


amount_strategy = st.decimals(-1_000, 1_000, places=1)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(amount_strategy, amount_strategy.filter(bool)),
        min_size=20,
        max_size=100,
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    def expected_ratio(numerator, denominator):
        cents = Fraction(numerator) / Fraction(denominator) * 100
        return (
            Decimal(int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)) / 100
        )

    assert compute_ratios(spark, pairs) == [expected_ratio(*pair) for pair in pairs]


def test_name_variants_normalize_to_same_key(spark):
    # These names are fictional.
    variants = [
        "Ren\N{LATIN SMALL LETTER E WITH ACUTE}e K. Strau\N{LATIN SMALL LETTER SHARP S}",
        "Rene\N{COMBINING ACUTE ACCENT}e K. Strauss",
        "REN\N{LATIN CAPITAL LETTER E WITH ACUTE}E K. STRAUSS",
        " Renee  K Strauss ",
        "Strauss, Renee K.",
        "Renee K. Strauss c/o Quill & Sons",
        "Renee K. Strauss (ring twice,\nleave at the door)",
    ]
    assert set(apply_parser(spark, name_key, variants).values()) == {"k renee strauss"}


def test_distinct_names_have_distinct_keys(spark):
    names = [
        "Ada Quill",
        "Ada Quilt",
        "Ada J. Quill",
        "Ada Ada Quill",
        "???",
        "!!!",
        "",
    ]
    assert len(set(apply_parser(spark, name_key, names).values())) == len(names)
