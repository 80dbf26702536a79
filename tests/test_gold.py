from urllib.parse import unquote

import pytest

from starmart.model import DATE, DEALER, FACT_KEYS, LABEL, MODEL
from starmart.operators.members import (
    get_changed_members,
    build_filtered_key_lookup,
    get_latest_members,
    get_next_key,
)
from starmart.plans.dealer_totals import DealerTotals
from starmart.plans.gold import (
    PartitionLayout,
    Star,
    import_dimension,
    refresh_dimension,
    refresh_star,
)
from starmart.plans.repair import repair_duplicate_members
from tests.helpers import (
    collect_multiset,
    get_file_mtimes,
    make_df,
    import_small_star,
    get_executed_plan,
    simulate_restart,
    make_sale,
    stopped_at,
)


@pytest.mark.parametrize(("keys", "first_free"), [([], 1), ([1, 9], 10), ([-4], -3)])
def test_next_surrogate_key_follows_max_key(spark, keys, first_free):
    assert (
        get_next_key(make_df(spark, [(None, key) for key in keys], DATE.schema), DATE)
        == first_free
    )


def test_member_name_is_chosen_by_latest_label_then_max_name(spark):
    rows = [("A", "1", "z"), ("A", "2", "b"), ("A", "2", "a"), ("A", None, "zz")]
    rows += [
        ("B", "1", "old"),
        ("B", "2", None),
        ("C", None, "only"),
        (None, "3", "nobody"),
    ]
    sales_df = make_df(
        spark, rows, "dealer_id string, date_id string, dealer_name string"
    )
    members = collect_multiset(
        get_latest_members(sales_df, DEALER), DEALER.id, "dealer_name"
    )
    assert members == {("A", "b"): 1, ("B", None): 1, ("C", "only"): 1}


def test_key_lookup_filters_large_dimension_to_ids_in_small_load(spark):
    dimension_df = spark.range(2_000_000).selectExpr("CAST(id DIV 2 AS STRING)", "id")
    sales_df = make_df(
        spark, [make_sale(date_id=label) for label in ("21", "21", "unknown", None)]
    )
    assert collect_multiset(
        build_filtered_key_lookup(
            sales_df, dimension_df.toDF(DATE.id, DATE.key), DATE
        ).limit(2)
    ) == {("21", 42): 1}


def test_small_load_detects_changes_without_shuffling_large_dimension(spark):
    dimension_df = spark.range(2_000_000).selectExpr(
        "CAST(id AS STRING)", "'Acme'", "id"
    )
    sales_df = make_df(
        spark,
        [
            make_sale(dealer_id="1"),
            make_sale(dealer_id="2", dealer_name="New"),
            make_sale(),
        ],
    )
    changes_df = get_changed_members(
        dimension_df.toDF(*DEALER.schema.names),
        get_latest_members(sales_df, DEALER),
        DEALER,
    )
    assert "LeftSemi, BuildRight" in get_executed_plan(changes_df)
    assert collect_multiset(changes_df) == {("2", "New", 2): 1, ("D1", "Acme", None): 1}


@pytest.mark.parametrize("session", ["spark", "like_a_cluster"])
def test_merge_updates_inserts_and_retains_members(spark, warehouse, request, session):
    request.getfixturevalue(session)
    existing = [
        ("A", "absent", 1),
        ("B", "old", 2),
        ("B", "older", 2**33),
        (None, "no id", 5),
    ]
    incoming = [("B", None), ("D", "second"), ("C", "first")]
    import_dimension(warehouse.star, DEALER, make_df(spark, existing, DEALER.schema))
    sales = [
        make_sale(dealer_id=dealer_id, dealer_name=name) for dealer_id, name in incoming
    ]
    refresh_dimension(warehouse.star, DEALER, make_df(spark, sales))
    merged_df = warehouse.star.dimensions[DEALER].read()
    assert sorted(collect_multiset(merged_df).elements(), key=lambda row: row[2]) == [
        ("A", "absent", 1),
        ("B", None, 2),
        (None, "no id", 5),
        ("B", None, 2**33),
        ("C", "first", 2**33 + 1),
        ("D", "second", 2**33 + 2),
    ]


def test_refresh_is_idempotent_with_duplicate_rows_and_null_ids(spark, warehouse):
    star = warehouse.star
    silver_df = make_df(
        spark, [make_sale(), make_sale(), make_sale(dealer_id=None, date_id=None)]
    )
    for _ in range(2):
        refresh_star(star, silver_df)
        assert collect_multiset(star.facts.read(), *FACT_KEYS) == {
            (1, 1, 1, 1): 2,
            (1, 1, None, None): 1,
        }
        assert collect_multiset(star.dimensions[DEALER].read()) == {
            ("D1", "Acme", 1): 1
        }
        assert collect_multiset(star.dimensions[MODEL].read()) == {
            ("Cat-M1", "Cat", 1): 1
        }


def test_new_member_does_not_inherit_orphaned_facts(spark, warehouse):
    import_small_star(warehouse.star, [("D1", "Acme", 1)], [1, 2])
    refresh_star(warehouse.star, make_df(spark, [make_sale(dealer_id="D2")]))
    facts = collect_multiset(warehouse.star.read_joined(), DEALER.id, DEALER.key)
    assert facts == {("D1", 1): 1, (None, 2): 1, ("D2", 3): 1}


def test_strict_mode_rejects_duplicate_keys_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="share a key"):
        refresh_star(
            warehouse.star,
            make_df(spark, [make_sale(), make_sale(revenue=1)]),
            strict=True,
        )
    assert not get_file_mtimes(warehouse.folder)


def test_merge_rewrites_only_affected_partition_after_single_row_initial_load(
    spark, warehouse
):
    for labels in (["1"], ["2", "3"]):
        refresh_star(
            warehouse.star,
            make_df(spark, [make_sale(date_id=label) for label in labels]),
        )
    star = simulate_restart(warehouse).star
    refresh_star(star, make_df(spark, [make_sale(date_id="2", revenue=7)]))
    assert star.facts.partitions() == [1, 2, 3]
    assert star.facts.superseded_folders() == [
        f"{star.facts.folder}/v000002-partial/date_block=2"
    ]
    assert collect_multiset(star.read_joined(), LABEL, "revenue") == {
        ("1", 100): 1,
        ("2", 7): 1,
        ("3", 100): 1,
    }


def test_table_keeps_partition_layout_of_first_write(spark, warehouse):
    sales_df = make_df(spark, [make_sale(date_id="1"), make_sale(date_id="2")])
    for layout in (PartitionLayout(labels_per_partition=10), PartitionLayout()):
        star = Star(spark, warehouse.star.folder, warehouse.star.schema, layout=layout)
        refresh_star(star, sales_df)
        assert (star.facts.partitions(), star.facts.read().count()) == ([0], 2)


def test_dimension_refresh_rewrites_only_changed_partitions(spark, warehouse):
    star = warehouse.star
    dealer_table = warehouse.star.dimensions[DEALER]
    sales_df = make_df(
        spark, [make_sale(dealer_id=f"D{number}") for number in range(5000)]
    )
    refresh_dimension(star, DEALER, sales_df)
    initial_mtimes = get_file_mtimes(dealer_table.folder)
    initial_files = set(dealer_table.read().inputFiles())
    refresh_dimension(star, DEALER, sales_df)
    assert get_file_mtimes(dealer_table.folder) == initial_mtimes

    refresh_dimension(
        star, DEALER, make_df(spark, [make_sale(dealer_id="D7", dealer_name="Renamed")])
    )
    new_files = set(dealer_table.read().inputFiles()) - initial_files
    assert spark.read.parquet(*map(unquote, new_files)).count() == 256
    assert collect_multiset(dealer_table.read(), "dealer_name") == {
        "Acme": 4999,
        "Renamed": 1,
    }


def test_interrupted_repair_does_not_orphan_facts(warehouse):
    star = warehouse.star
    import_small_star(
        star, [("D1", "a", 3), ("D1", "b", 8), (None, "c", 9)], [3, 8, 9, 77]
    )
    with stopped_at(star.dimensions[DEALER], "commit"):
        repair_duplicate_members(star)
    assert collect_multiset(star.facts.read(), DEALER.key) == {3: 2, None: 1, 77: 1}

    star = simulate_restart(warehouse).star
    repair_duplicate_members(star)
    assert collect_multiset(star.facts.read(), DEALER.key) == {3: 2, None: 1, 77: 1}
    assert collect_multiset(star.dimensions[DEALER].read()) == {("D1", "a", 3): 1}
    mtimes_after_repair = get_file_mtimes(star.folder)
    repair_duplicate_members(star)
    assert get_file_mtimes(star.folder) == mtimes_after_repair


def test_surrogate_key_dropped_by_repair_is_not_reused(spark, warehouse):
    star = warehouse.star
    import_small_star(star, [("D1", "a", 3), ("D1", "b", 4)], [3])
    repair_duplicate_members(star)
    refresh_dimension(star, DEALER, make_df(spark, [make_sale(dealer_id="D2")]))
    assert collect_multiset(star.dimensions[DEALER].read()) == {
        ("D1", "a", 3): 1,
        ("D2", "Acme", 5): 1,
    }


def test_dealer_totals_stay_correct_after_interruption_and_batch_replay(
    spark, warehouse
):
    totals = DealerTotals(warehouse.star)
    totals.start_from(
        make_df(
            spark,
            [
                make_sale(),
                make_sale(),
                make_sale(date_id="XY999"),
                make_sale(dealer_id=None),
            ],
        )
    )
    delivery_df = make_df(
        spark, [make_sale(revenue=7, units_sold=None), make_sale(dealer_id="D2")]
    )
    with stopped_at(totals.facts, "commit"):
        totals.apply(4, delivery_df)

    totals = DealerTotals(simulate_restart(warehouse).star)
    with pytest.raises(ValueError, match="stopped halfway"):
        totals.apply(5, delivery_df)
    for _ in range(2):
        totals.apply(4, delivery_df)
    expected = {
        ("D1", 2, 107, 1, 4): 1,
        ("D2", 1, 100, 1, 4): 1,
        (None, 1, 100, 1, None): 1,
    }
    assert collect_multiset(totals.summary.read()) == expected
    totals.apply(5, make_df(spark, [make_sale(revenue=8)]))
    assert ("D1", 2, 108, 2, 5) in collect_multiset(totals.summary.read())
    with pytest.raises(ValueError, match="cannot follow"):
        totals.apply(4, delivery_df)
