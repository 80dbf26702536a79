import pytest

from starmart.cli import main
from starmart.model import DEALER, DELIVERY_SCHEMA
from starmart.sources.datasets import Dataset
from tests.helpers import (
    HEADER,
    collect_multiset,
    make_csv_line,
    make_df,
    simulate_restart,
    make_sale,
    write_lines,
    write_parquet,
)


@pytest.fixture
def run(spark, warehouse):
    """Return a CLI runner that simulates a new application with an empty catalog on each call."""

    def run_command(*args):
        simulate_restart(warehouse)
        main(
            [str(warehouse.folder), "--prefix", warehouse.prefix, *map(str, args)],
            spark,
        )

    return run_command


def test_load_refresh_and_report_end_to_end(spark, warehouse, run, tmp_path, capsys):
    write_lines(
        tmp_path / "landing/a.csv",
        [HEADER, make_csv_line(units_sold=4), make_csv_line(), "broken"],
    )
    run("load", tmp_path / "landing")
    run("refresh")

    run("report", "branch-units", "--output", tmp_path / "report")
    assert collect_multiset(spark.read.parquet(str(tmp_path / "report"))) == {
        (2024, "North", 5): 1
    }
    total_revenue_sql = f"SELECT sum(revenue) FROM {warehouse.prefix}gold.fact_sales"
    run("sql", total_revenue_sql)
    assert "|200 " in capsys.readouterr().out
    run("sql", f"SELECT line_text FROM {warehouse.prefix}source.rejected_lines")
    assert "|broken " in capsys.readouterr().out
    run("integrity")
    assert "|dealer|1|0|0|0|0|0|2|" in capsys.readouterr().out.replace(" ", "")
    run("reconcile")
    assert "DT001" not in capsys.readouterr().out
    run("files")
    assert "|a.csv|true|2|1|" in capsys.readouterr().out.replace(" ", "")

    write_parquet(
        tmp_path / "fix.parquet", [make_sale(batch_no=1, revenue=70)], DELIVERY_SCHEMA
    )
    run("correct", tmp_path / "fix.parquet")
    run("sql", total_revenue_sql)
    assert "|70 " in capsys.readouterr().out


def test_load_renames_header_columns(warehouse, run, tmp_path):
    write_lines(
        tmp_path / "landing/a.csv",
        [HEADER.replace("revenue", "Betrag"), make_csv_line()],
    )
    run("load", tmp_path / "landing", "--rename", "Betrag=revenue")
    assert collect_multiset(warehouse.source.read(), "revenue") == {100: 1}


def test_import_star_and_replay_are_idempotent(spark, warehouse, run, odd_dir):
    def run_and_assert_idempotent(*command):
        snapshots = []
        for _ in range(2):
            run("--labels-per-partition", 100, *command)
            star = warehouse.reopened().star
            snapshots.append(
                (
                    collect_multiset(star.facts.read()),
                    collect_multiset(star.dimensions[DEALER].read()),
                )
            )
        assert snapshots[0] == snapshots[1]
        return snapshots[0]

    facts, dealers = run_and_assert_idempotent("import-star", odd_dir)
    assert facts.total() == Dataset(spark, odd_dir).facts.count()
    warehouse.source.append(make_df(spark, [make_sale(dealer_id="newcomer")]))
    run("refresh", "--silver-only")
    dim_replay_facts, dim_replay_dealers = run_and_assert_idempotent(
        "replay", "--dimension", "dealer"
    )
    assert (dim_replay_facts, dim_replay_dealers.total()) == (
        facts,
        dealers.total() + 1,
    )
    full_replay_facts, full_replay_dealers = run_and_assert_idempotent("replay")
    assert (full_replay_facts.total(), full_replay_dealers) == (
        facts.total() + 1,
        dim_replay_dealers,
    )


def test_deliver_merges_batch_and_withdraw_rolls_it_back(warehouse, run, tmp_path):
    write_parquet(tmp_path / "fix.parquet", [make_sale(batch_no=3)], DELIVERY_SCHEMA)
    for command, expected_count in (
        (["deliver", tmp_path / "fix.parquet"], 1),
        (["withdraw", 3], 0),
    ):
        run(*command)
        assert warehouse.reopened().star.facts.read().count() == expected_count


def test_maintenance_commands_are_noops_on_empty_warehouse(run, capsys):
    for command in ("retry-corrections", "rebuild-silver", "compact-bronze"):
        run(command)
    assert "Replaced 0 files" in capsys.readouterr().out


def test_database_source_requires_jdbc_url(run):
    with pytest.raises(SystemExit, match="spark.starmart.jdbc.url"):
        run("refresh", "--database-table", "sales")
