import pytest

from starmart.llm import equivalent_sql, queries
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.decontamination: equivalent_sql.BENCHMARK_OVERLAP,
    queries.substring_dedup: equivalent_sql.TEXTS_WITHOUT_REPEATS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)
