"""Report checks beyond unordered row comparison: sort order, nondeterministic output and query plans."""

import pytest

from starmart.model import DIMENSIONS
from starmart.reports import equivalent_sql, queries, sales
from tests.comparison import run_sql
from tests.helpers import collect_multiset, make_df, get_executed_plan, make_sale


def test_units_report_is_sorted_by_year_then_units_descending(
    spark, odd_dir, like_a_cluster
):
    report_df = queries.units_by_year_branch(spark, odd_dir)
    expected = run_sql(equivalent_sql.UNITS_BY_YEAR_BRANCH, odd_dir).to_pylist()
    assert [row.asDict() for row in report_df.collect()] == expected


def test_units_report_uses_column_pruning_and_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(queries.units_by_year_branch(spark, sample_dir))
    assert (
        "ReadSchema: struct<units_sold:bigint,sale_year:smallint,branch_name:string>"
        in plan
    )
    assert "partial_sum(units_sold" in plan


def test_top_branches_includes_ties_at_cutoff(spark):
    units_by_branch = {"a": 9, "b": 5, "c": 5, "d": 1}
    rows = [
        make_sale(branch_id=branch, units_sold=units)
        for branch, units in units_by_branch.items()
    ]
    rows += [make_sale(branch_id="d", sale_year=2025)]
    top_branches_df = sales.top_branches(make_df(spark, rows), places=2)
    ranks = collect_multiset(
        top_branches_df, "branch_id", "units_rank", "previous_rank"
    )
    assert ranks == {
        ("a", 1, None): 1,
        ("b", 2, None): 1,
        ("c", 2, None): 1,
        ("d", 1, 4): 1,
    }


def test_rollup_returns_grand_total_for_empty_input(spark):
    assert collect_multiset(sales.rollup(make_df(spark, []))) == {
        ("total", None, None, None, 0, 0, 0, 0): 1
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_preview_shows_up_to_100_stored_rows_per_dimension(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    preview_rows = collect_multiset(queries.table_preview(spark, data_dir))
    assert set(preview_rows.values()) == {1}
    for dimension in DIMENSIONS:
        members = run_sql(f"FROM stored_dim_{dimension.name}", data_dir).to_pylist()
        columns = (dimension.key, dimension.id, f"{dimension.name}_name")
        stored_rows = {
            (dimension.name, *map(member.get, columns)) for member in members
        }
        dimension_preview = {row for row in preview_rows if row[0] == dimension.name}
        assert dimension_preview <= stored_rows and len(dimension_preview) == min(
            100, len(stored_rows)
        )
