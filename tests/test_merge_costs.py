"""Large merges write each row once and shuffle only rows that may match on the merge key."""

from pyspark.sql.functions import expr, lit

from starmart.model import DATE, DEALER, DIMENSIONS, FACT_KEYS, LABEL
from starmart.operators.merge import semi_join_by_key, anti_join_by_key
from starmart.plans.corrections import apply_corrections
from starmart.plans.gold import import_star, refresh_dimensions, refresh_facts
from tests.conftest import spark_settings
from tests.costs import measured
from tests.helpers import collect_multiset, make_df, import_small_star, make_sale

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10k"}


def generate_sales(spark, num_rows, **overrides):
    """Generate sales, overriding columns with SQL expressions over the row index `id`."""
    columns = {name: lit(value) for name, value in make_sale().items()}
    columns |= {name: expr(expression) for name, expression in overrides.items()}
    return spark.range(0, num_rows, numPartitions=2).withColumns(columns).drop("id")


def test_large_refresh_writes_new_facts_once_and_merges_existing_facts(
    spark, warehouse
):
    star = warehouse.star
    import_small_star(
        star, [("D1", "Acme", 1), ("D2", "Bolt", 2), ("D3", "Core", 3)], [1, 2, 3]
    )
    apply_corrections(
        star, generate_sales(spark, 1, dealer_id="'D2'", revenue="7", batch_no="1")
    )
    silver_df = generate_sales(
        spark,
        20_000,
        date_id="CASE WHEN id < 3 THEN 'DT001' WHEN id > 3 THEN 'DT002' END",
        dealer_id="IF(id = 0, 'D2', 'D1')",
        revenue="5",
    )
    refresh_dimensions(star, silver_df)
    with spark_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(
        spark
    ) as metrics:
        refresh_facts(star, silver_df)
    assert collect_multiset(star.read_joined(), LABEL, DEALER.id, "revenue") == {
        ("DT001", "D1", 5): 2,
        ("DT001", "D2", 7): 1,
        ("DT001", "D3", 100): 1,
        ("DT002", "D1", 5): 19_996,
        (None, "D1", 5): 1,
    }
    assert metrics.written_rows < 20_100


def test_many_facts_in_few_partitions_are_imported_without_a_shuffle(spark, warehouse):
    member = make_sale() | dict.fromkeys(FACT_KEYS, 1)
    dimensions = {dim: make_df(spark, [member], dim.schema) for dim in DIMENSIONS}
    facts_df = generate_sales(spark, 24_000, **dict.fromkeys(FACT_KEYS, "id % 12"))
    with spark_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured(
        spark
    ) as metrics:
        import_star(warehouse.star, dimensions, facts_df)
    assert collect_multiset(warehouse.star.facts.read(), DATE.key) == dict.fromkeys(
        range(12), 2000
    )
    assert metrics.shuffled_rows < 100


def test_semi_and_anti_joins_shuffle_only_candidate_matches(spark, like_a_cluster):
    stored_df = spark.range(50_000).selectExpr(
        "NULLIF(id DIV 2, 0) AS key", "id AS value"
    )
    incoming_df = make_df(spark, [(None,), (7,), (7,), (-1,)], "key int")
    with measured(spark) as metrics:
        matched = collect_multiset(
            semi_join_by_key(stored_df, incoming_df, ["key"]), "value"
        )
        unmatched = collect_multiset(
            anti_join_by_key(stored_df, incoming_df, ["key"]), "value"
        )
    assert matched == dict.fromkeys([0, 1, 14, 15], 1)
    assert unmatched == dict.fromkeys(set(range(50_000)) - set(matched), 1)
    assert metrics.shuffled_rows < 5000


def test_corrections_for_unknown_dates_are_deferred_without_a_shuffle(
    spark, warehouse, like_a_cluster
):
    star = warehouse.star
    import_small_star(star, [("D1", "Acme", 1)], [1])
    corrections_df = generate_sales(
        spark,
        20_000,
        branch_id="CONCAT('B', id)",
        date_id="IF(id < 3, 'DT001', 'DT002')",
        revenue="7",
        batch_no="1",
    )
    with measured(spark) as metrics:
        apply_corrections(star, corrections_df)
    assert collect_multiset(star.facts.read(), "revenue", "batch_no") == {(7, 1): 1}
    assert collect_multiset(star.waiting_corrections.read(), LABEL) == {
        "DT001": 2,
        "DT002": 19_997,
    }
    assert metrics.shuffled_rows < 2000
