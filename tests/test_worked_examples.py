"""Test audits and reports on small datasets against hand-calculated results."""

from datetime import date

from starmart.model import DATE, DEALER, DIMENSIONS, FACT_KEYS
from starmart.quality.change_sets import diff_facts
from starmart.quality.names import find_misspellings, build_name_history
from starmart.quality.star import check_referential_integrity, reconcile
from starmart.reports.dealers import rolling_revenue
from starmart.reports.sales import monthly_trend
from starmart.sources.datasets import STORED_FACT_SCHEMA
from tests.helpers import collect_multiset, make_df, make_sale


def make_fact_row(**overrides):
    return make_sale() | dict.fromkeys(FACT_KEYS, 1) | overrides


def test_diff_facts_classifies_inserted_updated_and_unchanged_rows(spark):
    dimensions = {
        dim: make_df(spark, [make_fact_row()], dim.schema) for dim in DIMENSIONS
    }
    dealers = [
        ("same", None, 1),
        ("changed", None, 2),
        ("new", None, 3),
        ("silent", None, 4),
    ]
    dimensions[DEALER] = make_df(spark, dealers, DEALER.schema)
    facts_df = make_df(
        spark,
        [make_fact_row(dealer_dim_key=key) for key in (1, 2, 2, 4)],
        STORED_FACT_SCHEMA,
    )
    sales = [make_sale(dealer_id=dealer_id) for dealer_id in ("same", "new", "unknown")]
    sales.append(make_sale(dealer_id="changed", revenue=150, units_sold=None))

    changes_df = diff_facts(make_df(spark, sales), facts_df, dimensions)
    assert set(collect_multiset(changes_df, DEALER.key, *changes_df.columns[4:])) == {
        (1, 1, 1, "unchanged", 0, 0),
        (2, 1, 2, "update", -50, -2),
        (3, 1, 0, "insert", 100, 1),
    }


def test_referential_integrity_check_counts_each_violation_type(spark):
    members = [("A", None, 1), ("A", None, 2), (None, None, 3), ("B", None, 4)]
    facts = [make_fact_row(dealer_dim_key=key) for key in (1, 1, 1, 3, 9, 9, 8, None)]
    counts_df = check_referential_integrity(
        make_df(spark, facts, STORED_FACT_SCHEMA),
        make_df(spark, members, DEALER.schema),
        DEALER,
    )
    assert counts_df.first().asDict() == {
        "dimension": "dealer",
        "member_rows": 4,
        "null_id_rows": 1,
        "repeated_ids": 1,
        "unused_rows": 2,
        "null_key_facts": 1,
        "orphan_facts": 3,
        "matched_facts": 4,
    }


def test_reconcile_assigns_status_to_each_date_id(spark):
    dates_df = make_df(spark, [("equal", 1), ("short", 2), ("purged", 3)], DATE.schema)
    facts_df = make_df(
        spark,
        [make_fact_row(date_dim_key=key) for key in (1, 2, 3)],
        STORED_FACT_SCHEMA,
    )
    sales_df = make_df(
        spark,
        [
            make_sale(date_id=date_id)
            for date_id in ("equal", "short", "short", "pending")
        ],
    )
    reconciled_df = reconcile(sales_df, facts_df, dates_df)
    assert set(
        collect_multiset(
            reconciled_df, "date_id", "source_revenue", "fact_revenue", "status"
        )
    ) == {
        ("equal", 100, 100, "equal"),
        ("short", 200, 100, "different"),
        ("purged", 0, 100, "fact_only"),
        ("pending", 100, 0, "source_only"),
    }


def test_name_history_creates_new_version_when_name_reverts(spark):
    name_records = [
        ("1", "Acme"),
        ("2", "Acme"),
        ("3", "Apex"),
        ("3", "Acme"),
        ("4", None),
        ("5", "Acme"),
    ]
    sales_df = make_df(
        spark,
        [
            make_sale(date_id=date_id, dealer_name=name)
            for date_id, name in name_records
        ],
    )
    assert sorted(collect_multiset(build_name_history(sales_df, DEALER))) == [
        ("D1", 1, "Acme", "1", "3", False),
        ("D1", 2, "Apex", "3", "5", False),
        ("D1", 3, "Acme", "5", None, True),
    ]


def test_ytd_resets_each_year_and_yoy_growth_requires_prior_year_month(spark):
    revenue_rows = [
        (2023, 1, 100),
        (2023, 3, 50),
        (2024, 1, 100),
        (2024, 1, 50),
        (2024, 2, 30),
        (2024, 13, 9),
    ]
    sales = [
        make_sale(sale_year=year, sale_month=month, revenue=amount)
        for year, month, amount in revenue_rows
    ]
    assert set(collect_multiset(monthly_trend(make_df(spark, sales)))) == {
        ("Cat", 2023, 1, 100, 100, None, None),
        ("Cat", 2023, 3, 50, 150, None, None),
        ("Cat", 2024, 1, 150, 150, 100, 0.5),
        ("Cat", 2024, 2, 30, 180, None, None),
    }


def test_find_misspellings_detects_single_member_shared_by_frequent_names(
    spark, like_a_cluster
):
    ids_by_name = {"Acme": range(40), "Acne": range(39, 100), "Acmes": range(100, 130)}
    sales = [
        make_sale(dealer_id=f"D{n}", dealer_name=name)
        for name in ids_by_name
        for n in ids_by_name[name]
    ]
    assert collect_multiset(
        find_misspellings(make_df(spark, sales), DEALER, members_per_lane=3)
    ) == {
        ("Acme", "Acmes", 40, 30, False): 1,
        ("Acme", "Acne", 40, 61, True): 1,
    }


def test_rolling_revenue_uses_28_day_window(spark):
    revenue_rows = [(1, 1), (28, 10), (28, 20), (29, 100), (32, 1000)]
    sales_df = make_df(
        spark, [make_sale(sale_day=day, revenue=amount) for day, amount in revenue_rows]
    )
    assert set(collect_multiset(rolling_revenue(sales_df))) == {
        ("D1", date(2024, 1, 1), 1, 1, 1, 1),
        ("D1", date(2024, 1, 28), 30, 31, 3, 2),
        ("D1", date(2024, 1, 29), 100, 130, 3, 2),
    }
