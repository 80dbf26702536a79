"""Streaming jobs, including late data and replay of a micro-batch written but not checkpointed."""

import datetime
import os

import pytest

from starmart.model import DEALER, DELIVERY_SCHEMA, SALES_SCHEMA
from starmart.plans.refresh import refresh, replace_silver
from starmart.plans.silver import query_silver
from starmart.streaming import intake, totals
from starmart.streaming.feed import FileStream
from starmart.streaming.repeats import StreamDeduplicator
from starmart.streaming.star import (
    StreamingStar,
    start_delivery_stream,
    start_dimension_stream,
)
from tests.helpers import (
    HEADER,
    collect_multiset,
    make_csv_line,
    get_file_mtimes,
    make_df,
    import_small_star,
    make_sale,
    write_lines,
    write_parquet,
)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStream(spark, tmp_path / "in box", tmp_path / "checkpoint")


@pytest.fixture
def star(spark, warehouse):
    return StreamingStar(spark, warehouse.star.folder, warehouse.star.schema)


def run_with_replay(feed, start_query):
    """Process available files, then delete the last checkpoint commit and restart to replay that batch."""
    start_query().awaitTermination()
    last_commit = max(
        (feed.checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    start_query().awaitTermination()


def stream_files_with_replay(feed, start_query, batches, schema=SALES_SCHEMA):
    """Write and process one file per micro-batch, then replay the last micro-batch."""
    for file_number, rows in enumerate(batches, start=1):
        write_parquet(feed.path / f"{file_number}.parquet", rows, schema)
        if file_number < len(batches):
            start_query().awaitTermination()
    run_with_replay(feed, start_query)


def test_arriving_files_are_loaded_exactly_once(feed, warehouse):
    def start_query():
        return intake.load_arriving_files(
            feed, warehouse.source, warehouse.rejected_lines
        )

    write_lines(feed.path / "a.csv", [HEADER, make_csv_line(revenue=1)])
    start_query().awaitTermination()
    write_lines(
        feed.path / "b c.csv",
        [HEADER, make_csv_line(revenue=1), "broken", make_csv_line(revenue=2)],
    )
    run_with_replay(feed, start_query)
    assert collect_multiset(warehouse.source.read(), "revenue") == {1: 2, 2: 1}
    assert collect_multiset(warehouse.rejected_lines.read()) == {
        ("b c.csv", 3, "broken", "fields"): 1
    }


def test_two_streams_can_append_to_one_table(spark, warehouse, tmp_path):
    for revenue in (1, 2):
        feed = FileStream(
            spark, tmp_path / f"inbox{revenue}", tmp_path / f"checkpoint{revenue}"
        )
        write_lines(feed.path / "a.csv", [HEADER, make_csv_line(revenue=revenue)])
        target_tables = warehouse.source, warehouse.rejected_lines
        intake.load_arriving_files(feed, *target_tables).awaitTermination()
    assert collect_multiset(warehouse.source.read(), "revenue") == {1: 1, 2: 1}


def test_stream_appends_to_silver_exactly_once(spark, feed, warehouse):
    silver = warehouse.silver
    stream_files_with_replay(
        feed,
        lambda: intake.append_to_silver(feed, silver),
        [[make_sale()], [make_sale(), make_sale()]],
    )
    silver_df = spark.read.parquet(str(silver.folder))
    assert collect_multiset(silver_df, "model_category", "revenue_per_unit") == {
        ("Cat", 100.0): 3
    }


def test_batch_and_streamed_rows_share_silver_and_fact_tables(spark, feed, warehouse):
    warehouse.source.append(make_df(spark, [make_sale(revenue=1)]))
    refresh(warehouse)
    batches = [[make_sale(revenue=2)], [make_sale(revenue=3, date_id=None)]]
    stream_files_with_replay(
        feed, lambda: intake.append_to_silver(feed, warehouse.silver), batches
    )
    warehouse.source.append(make_df(spark, [make_sale(revenue=4, date_id="DT002")]))
    for job in (refresh, replace_silver):
        job(warehouse)
        path_query_df = query_silver(
            spark, warehouse.silver.folder, "SELECT * FROM {silver}"
        )
        for df in (warehouse.silver.read(), path_query_df, warehouse.star.facts.read()):
            assert collect_multiset(df, "revenue") == {1: 1, 2: 1, 3: 1, 4: 1}


def test_later_extract_preserves_streamed_facts_and_names(spark, feed, warehouse):
    streamed_sales = [
        make_sale(revenue=1),
        make_sale(revenue=2, date_id="DT002", dealer_name="New"),
    ]
    stream_files_with_replay(
        feed, lambda: intake.append_to_silver(feed, warehouse.silver), [streamed_sales]
    )
    refresh(warehouse)
    warehouse.source.append(make_df(spark, [make_sale(revenue=3)]))
    refresh(warehouse)
    facts = collect_multiset(warehouse.star.read_joined(), "revenue", "dealer_name")
    assert facts == {(1, "New"): 1, (2, "New"): 1, (3, "New"): 1}


def test_file_with_old_timestamp_is_not_skipped(feed, warehouse):
    write_parquet(feed.path / "new.parquet", [make_sale()])
    intake.append_to_silver(feed, warehouse.silver).awaitTermination()
    write_parquet(feed.path / "old.parquet", [make_sale()])
    os.utime(feed.path / "old.parquet", (10**9, 10**9))
    intake.append_to_silver(feed, warehouse.silver).awaitTermination()
    assert warehouse.silver.read().count() == 2


def test_duplicates_are_dropped_across_restarts(spark, feed, warehouse):
    deduplicator = StreamDeduplicator(warehouse)
    stored_sale, new_sale, late_sale = (
        make_sale(revenue=revenue, date_id=None) for revenue in (None, 2, 3)
    )
    source_df = make_df(spark, [stored_sale])
    batches = [[stored_sale, new_sale, new_sale], [new_sale, late_sale, stored_sale]]
    stream_files_with_replay(feed, lambda: deduplicator.start(feed, source_df), batches)
    assert collect_multiset(deduplicator.passed.read(), "revenue") == {2: 1, 3: 1}


def test_deduplicator_prunes_partitions_when_batch_has_null_label(spark, warehouse):
    deduplicator = StreamDeduplicator(warehouse)
    deduplicator.held.replace(
        make_df(spark, [make_sale(date_id=label) for label in (None, "A", "B", "C")])
    )
    candidates_df = deduplicator.comparable_rows(
        make_df(spark, [make_sale(date_id=None), make_sale(date_id="B")])
    )
    assert collect_multiset(candidates_df, "date_id") == {None: 1, "B": 1}
    assert len(candidates_df.inputFiles()) == 2


def test_late_sales_are_aggregated_by_sale_year(feed, warehouse):
    report_table = totals.branch_units_table(warehouse.star)
    sale_with_nulls = make_sale(sale_year=None, branch_name=None, units_sold=None)
    batches = [
        [make_sale(), make_sale(sale_year=2001), sale_with_nulls],
        [make_sale(sale_year=2001), sale_with_nulls],
    ]
    stream_files_with_replay(
        feed, lambda: totals.start_branch_units_stream(feed, report_table), batches
    )
    expected = {
        (2024, "North", 1, 1): 1,
        (2001, "North", 2, 2): 1,
        (None, None, None, 2): 1,
    }
    assert collect_multiset(report_table.read()) == expected


def test_running_stream_updates_weekly_totals(spark, warehouse, tmp_path):
    feed = FileStream(
        spark, tmp_path / "inbox", tmp_path / "checkpoint", interval="100 milliseconds"
    )
    report_table = totals.weekly_revenue_table(warehouse.star)
    write_parquet(
        feed.path / "1.parquet", [make_sale(sale_day=7), make_sale(sale_day=32)]
    )
    query = totals.start_weekly_revenue_stream(feed, report_table)
    try:
        query.processAllAvailable()
        write_parquet(tmp_path / "2.parquet", [make_sale(sale_day=1, revenue=None)])
        (tmp_path / "2.parquet").rename(feed.path / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    monday = datetime.date(2024, 1, 1)
    assert collect_multiset(report_table.read()) == {
        (monday, "Make", 2, 100, 2): 1,
        (None, "Make", 1, 100, 1): 1,
    }


def test_dimension_stream_ignores_stale_names_and_preserves_surrogate_keys(feed, star):
    def make_dealer_sale(dealer_id, label, name):
        return make_sale(dealer_id=dealer_id, date_id=label, dealer_name=name)

    batches = [
        [make_dealer_sale("M", "5", "current"), make_dealer_sale("N", None, "undated")],
        [
            make_dealer_sale("M", "4", "old"),
            make_dealer_sale("N", "1", None),
            make_dealer_sale("A", "1", "new"),
        ],
    ]
    stream_files_with_replay(
        feed, lambda: start_dimension_stream(feed, star, DEALER), batches
    )
    expected = {
        ("M", "current", 1, "5"): 1,
        ("N", None, 2, "1"): 1,
        ("A", "new", 3, "1"): 1,
    }
    assert collect_multiset(star.dimensions[DEALER].read()) == expected


def test_micro_batch_without_changes_writes_no_files(feed, star):
    stream_files_with_replay(
        feed,
        lambda: start_dimension_stream(feed, star, DEALER),
        [[make_sale(date_id="5")]],
    )
    mtimes_before = get_file_mtimes(star.folder)
    write_parquet(
        feed.path / "late.parquet", [make_sale(date_id="4", dealer_name="Old")]
    )
    start_dimension_stream(feed, star, DEALER).awaitTermination()
    assert get_file_mtimes(star.folder) == mtimes_before


def test_latest_delivery_is_kept_when_split_across_batches_or_out_of_order(feed, star):
    def make_delivery_rows(*dealer_batch_pairs):
        return [
            make_sale(dealer_id=dealer_id, batch_no=batch_no)
            for dealer_id, batch_no in dealer_batch_pairs
        ]

    batches = [
        make_delivery_rows(("split", 2), ("overtaken", 3), (None, 1), ("alone", 1)),
        make_delivery_rows(("split", 2), ("split", 1), ("overtaken", 2), (None, 2)),
    ]
    stream_files_with_replay(
        feed, lambda: start_delivery_stream(feed, star), batches, DELIVERY_SCHEMA
    )
    expected = {("split", 2): 2, ("overtaken", 3): 1, (None, 2): 1, ("alone", 1): 1}
    assert collect_multiset(star.read_joined(), DEALER.id, "batch_no") == expected


def test_delivery_stream_upserts_into_imported_star(feed, star):
    import_small_star(star, [("D1", "stale", 1), ("D2", "kept", 2)], [1, 2])
    write_parquet(
        feed.path / "1.parquet", [make_sale(batch_no=1, revenue=7)], DELIVERY_SCHEMA
    )
    start_delivery_stream(feed, star).awaitTermination()
    assert collect_multiset(star.read_joined(), "dealer_name", "revenue") == {
        ("Acme", 7): 1,
        ("kept", 100): 1,
    }
