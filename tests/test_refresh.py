"""End-to-end refresh and backfill, including recovery from a crash at each write."""

from starmart.model import DATE, DEALER, DELIVERY_SCHEMA, LABEL
from starmart.plans.backfill import backfill
from starmart.plans.corrections import apply_corrections
from starmart.plans.refresh import load_and_refresh, refresh
from tests.helpers import (
    HEADER,
    collect_multiset,
    make_csv_line,
    get_file_mtimes,
    make_df,
    simulate_restart,
    make_sale,
    stopped_at,
    write_lines,
)

INITIAL_SALES = [
    make_sale(dealer_id="M", date_id="A01"),
    make_sale(dealer_id="Z", date_id="B01"),
]


def collect_star_rows(warehouse):
    return collect_multiset(
        warehouse.star.read_joined(), DEALER.id, DEALER.key, "dealer_name", LABEL
    )


def test_refresh_recovers_from_crash_at_each_step(spark, warehouse):
    warehouse.source.append(make_df(spark, INITIAL_SALES))
    refresh(warehouse)
    facts_before = collect_multiset(warehouse.star.facts.read())
    warehouse.source.append(make_df(spark, [make_sale(dealer_id="A", date_id="C01")]))

    crash_injectors = [
        lambda wh: stopped_at(wh.mark, "commit"),
        lambda wh: stopped_at(wh.silver, "write_extract"),
        lambda wh: stopped_at(wh.star.dimensions[DATE], "commit"),
        lambda wh: stopped_at(wh.star.facts, "commit"),
    ]
    for inject_crash in crash_injectors:
        with inject_crash(warehouse):
            refresh(warehouse)
        warehouse = simulate_restart(warehouse)
        assert collect_multiset(warehouse.star.facts.read()) == facts_before

    warehouse.source.append(
        make_df(spark, [make_sale(dealer_id="Z", dealer_name="New", date_id="D01")])
    )
    refresh(warehouse)
    assert collect_star_rows(warehouse) == {
        ("M", 1, "Acme", "A01"): 1,
        ("Z", 2, "New", "B01"): 1,
        ("A", 3, "Acme", "C01"): 1,
        ("Z", 2, "New", "D01"): 1,
    }
    mtimes_before = get_file_mtimes(warehouse.folder)
    refresh(simulate_restart(warehouse))
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_landing_files_are_loaded_into_star_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for label in ("A01", "B01"):
        write_lines(
            landing_dir / f"{label}.csv",
            [HEADER, make_csv_line(date_id=label), "broken"],
        )
        load_and_refresh(warehouse, landing_dir)
    assert collect_star_rows(warehouse) == {
        ("D1", 1, "Acme", "A01"): 1,
        ("D1", 1, "Acme", "B01"): 1,
    }


def test_refresh_between_uncommitted_load_and_retry_loses_no_rows(spark, warehouse):
    with stopped_at(warehouse.source, "commit"):
        warehouse.source.append(make_df(spark, INITIAL_SALES[1:]), "load")
    refresh(warehouse)
    warehouse.source.append(make_df(spark, INITIAL_SALES), "load")
    refresh(warehouse)
    assert collect_multiset(warehouse.silver.read(), LABEL) == {"A01": 1, "B01": 1}


def test_backfill_loads_late_rows_without_restoring_stale_names(spark, warehouse):
    warehouse.source.append(make_df(spark, INITIAL_SALES))
    refresh(warehouse)
    initial_files = set(warehouse.bronze.read().inputFiles())
    late_sales = [
        make_sale(dealer_id="M", date_id="A01"),
        make_sale(dealer_id="Z", dealer_name="Old", date_id="A01"),
        make_sale(dealer_id="M", dealer_name="Renamed", date_id="A02"),
        make_sale(dealer_id="N", date_id="A02"),
        make_sale(date_id=None),
    ]
    warehouse.source.append(make_df(spark, late_sales))

    with stopped_at(warehouse.silver, "replace_blocks"):
        backfill(warehouse)
    with stopped_at(warehouse.star.facts, "commit"):
        backfill(warehouse)
    warehouse = simulate_restart(warehouse)
    backfill(warehouse)

    assert collect_star_rows(warehouse) == {
        ("M", 1, "Renamed", "A01"): 2,
        ("M", 1, "Renamed", "A02"): 1,
        ("Z", 2, "Acme", "A01"): 1,
        ("Z", 2, "Acme", "B01"): 1,
        ("N", 3, "Acme", "A02"): 1,
    }
    for layer in (warehouse.bronze, warehouse.silver):
        assert collect_multiset(layer.read(), LABEL) == {"A01": 3, "A02": 2, "B01": 1}
    assert len(initial_files & set(warehouse.bronze.read().inputFiles())) == 1
    mtimes_before = get_file_mtimes(warehouse.folder)
    backfill(warehouse)
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_backfill_preserves_corrections(spark, warehouse):
    warehouse.source.append(make_df(spark, [make_sale(), make_sale()]))
    refresh(warehouse)
    apply_corrections(
        warehouse.star,
        make_df(spark, [make_sale(batch_no=1, revenue=7)], DELIVERY_SCHEMA),
    )
    warehouse.source.append(make_df(spark, [make_sale(dealer_id="late")]))
    backfill(warehouse)
    facts = collect_multiset(warehouse.star.read_joined(), DEALER.id, "revenue")
    assert facts == {("D1", 7): 1, ("late", 100): 1}
