"""Test the text, money and date column expressions."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import day, collect_rows, parse_timestamp, parse_decimal
from tillhouse.functions.dates import date_in_range, days_before, month_of, months_apart
from tillhouse.functions.money import average_sale, checked_decimal_cast, sale_amount
from tillhouse.functions.text import clean_label, normalize_name, title_case
from tillhouse.sources.inputs import create_literal_df
from tillhouse.tables import SALE_AMOUNT


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against each case, a tuple of inputs followed by the expected value."""
    df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    assert collect_rows(df.select("*", expression)) == cases


def test_title_case_splits_words_only_on_ascii_spaces(spark):
    cases = [
        (None, ""),
        ("   ", ""),
        ("o'NEIL mc-DONALD", "O'neil Mc-donald"),
        (" ANA  maría ", "Ana  María"),
        ("\tana\u00a0LUZ", "\tana\u00a0luz"),
        ("ǆuro 🙂A", "Ǆuro 🙂a"),
    ]
    assert_expression_results(spark, "text string", title_case("text"), cases)


def test_clean_label_trims_only_leading_and_trailing_spaces(spark):
    cases = [
        (None, None),
        ("  ", ""),
        (" ÑU  Gris ", "ñu  gris"),
        ("\tWEB\u00a0", "\tweb\u00a0"),
    ]
    assert_expression_results(spark, "text string", clean_label("text"), cases)


def test_normalize_name_collapses_repeated_spaces(spark):
    assert_expression_results(
        spark, "text string", normalize_name("text"), [(" Ana   LUZ\t ", "ana luz\t")]
    )


def test_sale_amount_is_exact_and_never_null(spark):
    cases = [
        (None, parse_decimal("10.00"), parse_decimal("0.00")),
        (2, None, parse_decimal("0.00")),
        (-1, parse_decimal("10.00"), parse_decimal("-10.00")),
        (
            2**31 - 1,
            parse_decimal("9999999999.99"),
            parse_decimal("21474836469978525163.53"),
        ),
    ]
    assert_expression_results(
        spark, "cantidad int, precio_unitario decimal(12,2)", sale_amount(), cases
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)), min_size=30
    )
)
@example([(5, 2), (-5, 2), (0, 1), (499_999_999, 10**9), (10**25 + 1, 2 * 10**12)])
def test_average_sale_rounds_half_away_from_zero(spark, cents_and_counts):
    cases = [(parse_decimal("1"), 0, None)]
    for cents, sale_count in cents_and_counts:
        rounded = math.floor(Fraction(abs(cents), sale_count) + Fraction(1, 2))
        cases.append(
            (Decimal(cents) / 100, sale_count, Decimal(rounded).copy_sign(cents) / 100)
        )
    average = average_sale(col("total"), col("sales"))
    assert_expression_results(
        spark, "total decimal(38,2), sales bigint", average, cases
    )


def test_checked_decimal_cast_raises_on_overflow_without_ansi_mode(spark):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    overflow_df = create_literal_df(
        non_ansi_spark, [(parse_decimal("1000000000000.00"),)], "total decimal(38,2)"
    )
    with pytest.raises(PySparkException, match="does not fit"):
        overflow_df.select(checked_decimal_cast(col("total"), SALE_AMOUNT)).collect()


def test_date_in_range_includes_entire_start_and_end_days(spark):
    cases = [
        (None, False),
        (parse_timestamp("2025-01-31 23:59:59.999999"), False),
        (parse_timestamp("2025-02-01 00:00"), True),
        (parse_timestamp("2025-02-03 23:59:59.999999"), True),
        (parse_timestamp("2025-02-04 00:00"), False),
    ]
    in_range = date_in_range("at", day("2025-02-01"), day("2025-02-03"))
    assert_expression_results(spark, "at timestamp_ntz", in_range, cases)


def test_month_truncation_and_difference(spark):
    assert_expression_results(
        spark, "at date", month_of("at"), [(day("2024-02-29"), day("2024-02-01"))]
    )
    cases = [
        (day("2025-01-01"), day("2024-12-31"), 1),
        (day("2024-01-31"), day("2025-02-01"), -13),
    ]
    assert_expression_results(
        spark, "later date, earlier date", months_apart("later", "earlier"), cases
    )


def test_days_before_clamps_to_min_date():
    assert days_before(date(2024, 3, 1), 1) == date(2024, 2, 29)
    assert days_before(date(1, 1, 5), 90) == date.min
