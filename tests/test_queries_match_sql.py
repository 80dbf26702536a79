"""Compare each query with its DuckDB equivalent on the sample and edge-case ("odd") datasets.

The edge-case dataset runs with broadcasts disabled, so both broadcast and shuffle joins are covered.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.estimates import equivalent_sql as estimates_sql
from starmart.estimates import queries as estimates
from starmart.plans import equivalent_sql as plans_sql
from starmart.plans import queries as plans
from starmart.quality import equivalent_sql as quality_sql
from starmart.quality import queries as quality
from starmart.reports import equivalent_sql as reports_sql
from starmart.reports import queries as reports
from starmart.sources import equivalent_sql as sources_sql
from starmart.sources import queries as sources
from tests.comparison import assert_matches_sql
from tests.helpers import CLUSTER_LIKE_SETTINGS, get_executed_plan

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)

SQL_EQUIVALENTS = {
    estimates.approx_heavy_keys: estimates_sql.HEAVY_KEYS,
    estimates.product_demand_forecast: estimates_sql.PRODUCT_DEMAND_FORECAST,
    plans.dealer_totals_maintenance: plans_sql.DEALER_TOTALS,
    plans.delivery_rollback: plans_sql.FACTS_WITHOUT_SECOND_DELIVERY,
    plans.dense_surrogate_keys: plans_sql.DENSE_SURROGATE_KEYS,
    plans.dim_branch_refresh: plans_sql.DIM_BRANCH_REFRESH,
    plans.dim_date_refresh: plans_sql.DIM_DATE_REFRESH,
    plans.dim_dealer_refresh: plans_sql.DIM_DEALER_REFRESH,
    plans.dim_model_refresh: plans_sql.DIM_MODEL_REFRESH,
    plans.dimensions_initial_load: plans_sql.DIMENSIONS_INITIAL_LOAD,
    plans.duplicate_member_repair: plans_sql.DUPLICATE_MEMBER_REPAIR,
    plans.end_to_end_refresh: plans_sql.END_TO_END_REFRESH,
    plans.end_to_end_successive_runs: plans_sql.END_TO_END_SUCCESSIVE_RUNS,
    plans.extract_to_silver: plans_sql.EXTRACT_TO_SILVER,
    plans.fact_corrections_merge: plans_sql.FACT_CORRECTIONS_MERGE,
    plans.fact_incremental_merge: plans_sql.FACT_INCREMENTAL_MERGE,
    plans.fact_initial_load: plans_sql.FACT_INITIAL_LOAD,
    plans.gold_replay: plans_sql.CORRECTED_AND_REPLAYED_STAR,
    plans.incremental_extract: plans_sql.INCREMENTAL_EXTRACT,
    plans.initial_extract: plans_sql.INITIAL_EXTRACT,
    plans.late_rows_backfill: plans_sql.LATE_ROWS_BACKFILL,
    plans.late_rows_to_star: plans_sql.LATE_ROWS_TO_STAR,
    plans.member_keys: plans_sql.MEMBER_KEYS,
    plans.pending_rows: plans_sql.PENDING_ROWS,
    plans.set_aside_corrections_retry: plans_sql.CORRECTIONS_AFTER_RETRY,
    plans.silver_build: plans_sql.SILVER_BUILD,
    plans.silver_path_sql: plans_sql.MODEL_CATEGORIES,
    plans.star_key_lookup: plans_sql.STAR_KEY_LOOKUP,
    plans.warehouse_setup: plans_sql.WAREHOUSE_SETUP,
    quality.csv_quarantine: quality_sql.FAILING_LINES,
    quality.dealer_identity_groups: quality_sql.DEALER_IDENTITY_GROUPS,
    quality.dealer_name_history: quality_sql.DEALER_NAME_HISTORY,
    quality.dimension_change_set: quality_sql.DIMENSION_CHANGE_SET,
    quality.extract_backlog: quality_sql.EXTRACT_BACKLOG,
    quality.fact_change_set: quality_sql.FACT_CHANGE_SET,
    quality.fact_key_conflicts: quality_sql.FACT_KEY_CONFLICTS,
    quality.member_name_variants: quality_sql.MEMBER_NAME_VARIANTS,
    quality.misspelt_branch_names: quality_sql.MISSPELT_BRANCH_NAMES,
    quality.repeated_rows_removal: quality_sql.DISTINCT_SALES,
    quality.resent_files: quality_sql.DUPLICATE_FILES,
    quality.skipped_late_rows: quality_sql.SKIPPED_LATE_ROWS,
    quality.source_fact_reconciliation: quality_sql.SOURCE_FACT_RECONCILIATION,
    quality.source_profile: quality_sql.SOURCE_PROFILE,
    quality.source_validation: quality_sql.SOURCE_VALIDATION,
    quality.star_integrity_check: quality_sql.STAR_INTEGRITY,
    reports.branch_dealer_networks: reports_sql.BRANCH_DEALER_NETWORKS,
    reports.date_label_calendar: reports_sql.DATE_LABEL_CALENDAR,
    reports.dealer_cohort_retention: reports_sql.DEALER_COHORT_RETENTION,
    reports.dealer_rolling_revenue: reports_sql.DEALER_ROLLING_REVENUE,
    reports.monthly_revenue_trend: reports_sql.MONTHLY_REVENUE_TREND,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.product_market_share: reports_sql.PRODUCT_MARKET_SHARE,
    reports.sales_rollup: reports_sql.SALES_ROLLUP,
    reports.star_category_revenue: reports_sql.CATEGORY_REVENUE,
    reports.star_dealer_concentration: reports_sql.DEALER_CONCENTRATION,
    reports.star_flat_export: reports_sql.FLAT_STAR,
    reports.star_top_models_per_dealer: reports_sql.TOP_MODELS_PER_DEALER,
    reports.top_branches_per_year: reports_sql.TOP_BRANCHES_PER_YEAR,
    reports.units_by_year_branch: reports_sql.UNITS_BY_YEAR_BRANCH,
    sources.database_append: sources_sql.ALL_SALES,
    sources.units_as_text: sources_sql.UNITS_AS_TEXT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(key, value)
    inputs = {"sample": (spark, sample_dir), "odd": (cluster_like_session, odd_dir)}

    def run_comparison(query, dataset):
        session, data_dir = inputs[dataset]
        result_df = query(session, data_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_executed_plan(result_df))
        assert_matches_sql(result_df, SQL_EQUIVALENTS[query], data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
