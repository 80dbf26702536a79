import datetime
from itertools import product

from starmart.functions.dates import (
    label_block,
    month_number,
    month_start,
    sale_date,
    week_start,
)
from starmart.functions.sales import model_category, revenue_per_unit
from starmart.functions.text import normalize_name, is_blank
from tests.helpers import make_df, make_sale


def evaluate_expression(spark, expression, rows):
    return [value for (value,) in make_df(spark, rows).select(expression).collect()]


def test_model_category_is_prefix_before_first_ascii_hyphen(spark):
    cases = {
        "a-b-c": "a",
        "ab": "ab",
        "": "",
        "-z": "",
        " A-b": " A",
        "a–b": "a–b",
        None: None,
    }
    rows = [make_sale(model_id=model_id) for model_id in cases]
    assert evaluate_expression(spark, model_category(), rows) == list(cases.values())


def test_revenue_per_unit_is_null_when_undefined(spark):
    rows = [make_sale(revenue=7, units_sold=units) for units in (2, -2, 0, None)] + [
        make_sale(revenue=None)
    ]
    assert evaluate_expression(spark, revenue_per_unit(), rows) == [
        3.5,
        -3.5,
        None,
        None,
        None,
    ]


def test_sale_date_accepts_only_valid_dates_in_supported_year_range(spark):
    def get_expected_date(year, month, day):
        try:
            return datetime.date(year, month, day) if 1970 <= year <= 2099 else None
        except (TypeError, ValueError):
            return None

    years = (None, 0, 1969, 1970, 2000, 2023, 2024, 2099, 2100)
    cases = list(
        product(years, (None, 0, 1, 2, 4, 12, 13), (None, 0, 1, 29, 30, 31, 200))
    )
    rows = [
        make_sale(sale_year=year, sale_month=month, sale_day=day)
        for year, month, day in cases
    ]
    assert evaluate_expression(spark, sale_date(), rows) == [
        get_expected_date(*date_parts) for date_parts in cases
    ]


def test_weeks_start_on_monday(spark):
    rows = [make_sale(sale_year=2025, sale_month=1, sale_day=day) for day in (1, 5, 6)]
    mondays = [
        datetime.date(2024, 12, 30),
        datetime.date(2024, 12, 30),
        datetime.date(2025, 1, 6),
    ]
    assert evaluate_expression(spark, week_start(sale_date()), rows) == mondays


def test_month_number_round_trips_to_month_start(spark):
    rows = [make_sale(sale_month=month) for month in range(1, 13)]
    month_starts = [datetime.date(2024, month, 1) for month in range(1, 13)]
    assert evaluate_expression(spark, month_start(month_number()), rows) == month_starts


def test_label_block_groups_adjacent_labels_and_is_never_null(spark):
    rows = [
        make_sale(date_id=label)
        for label in ("DT31400", "DT31499", "DT31500", "", "x", None)
    ]
    blocks = evaluate_expression(spark, label_block(), rows)
    assert blocks[0] == blocks[1] != blocks[2]
    assert None not in blocks


def test_normalize_name_lowercases_ascii_and_collapses_spaces(spark):
    cases = {"  Acme   CARS ": "acme cars", "É\tA": "É\ta", "   ": None, None: None}
    rows = [make_sale(dealer_name=name) for name in cases]
    assert evaluate_expression(spark, normalize_name("dealer_name"), rows) == list(
        cases.values()
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    rows = [make_sale(branch_id=text) for text in (None, "", "  ", "\t", " a")]
    assert evaluate_expression(spark, is_blank("branch_id"), rows) == [
        True,
        True,
        True,
        False,
        False,
    ]
