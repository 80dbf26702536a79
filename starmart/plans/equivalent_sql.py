"""Independent DuckDB SQL equivalents of the queries in this package."""

from starmart.functions.equivalent_sql import (
    MODEL_CATEGORY,
    REVENUE_PER_UNIT,
    TOTAL_REVENUE,
    TOTAL_UNITS,
)
from starmart.model import WATERMARK_SCHEMA, SALES_SCHEMA
from starmart.sources.equivalent_sql import ALL_SALES

_DIMENSIONS = ("model", "branch", "dealer", "date")
_DIMENSIONS_WITH_NAMES = ("branch", "dealer")
_KEYS = "model_dim_key, branch_dim_key, dealer_dim_key, date_dim_key"
_IDS = "branch_id, dealer_id, model_id, date_id"
_DERIVED_COLUMNS = (
    f"{MODEL_CATEGORY} AS model_category, {REVENUE_PER_UNIT} AS revenue_per_unit"
)
_FACT_COLUMNS = f"revenue, units_sold, {REVENUE_PER_UNIT} AS revenue_per_unit, {_KEYS}"

FLAT_COLUMNS = f"""
model_id, {MODEL_CATEGORY} AS model_category, branch_id, branch_name, dealer_id, dealer_name,
date_id, revenue, units_sold, {REVENUE_PER_UNIT} AS revenue_per_unit
"""
STORED_WATERMARK = "(SELECT max(last_load) FROM water_mark)"
IS_PENDING = f"date_id IS NOT NULL AND coalesce(date_id > {STORED_WATERMARK}, true)"


def refreshed_dimension_sql(
    name: str, silver_table: str, include_stored: bool, include_fact_keys: bool = False
) -> str:
    """Build SQL for merging `silver_table` into the stored dimension, or into an empty one."""
    stored = f"(SELECT * FROM stored_dim_{name} WHERE {include_stored})"
    used_keys = (
        f"({stored} UNION ALL BY NAME FROM stored_fact_sales WHERE {include_fact_keys})"
    )
    name_column = f"{name}_name," if name in _DIMENSIONS_WITH_NAMES else ""
    merged_name = f"""
        CASE WHEN i.{name}_id IS NULL THEN s.{name}_name ELSE i.{name}_name END AS {name}_name,
    """
    return f"""
    WITH i AS (
        SELECT {name_column} {name}_id FROM {silver_table} WHERE {name}_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {name}_id
            ORDER BY date_id DESC NULLS LAST, {name}_{'name' if name_column else 'id'} DESC NULLS LAST)
    )
    SELECT s.{name}_id, {merged_name if name_column else ''}
           {name}_dim_key, {name}_dim_key AS stored_key
    FROM {stored} s LEFT JOIN i ON s.{name}_id = i.{name}_id
    UNION ALL
    SELECT {name}_id, {name_column}
           (SELECT coalesce(max({name}_dim_key), 0) FROM {used_keys})
               + row_number() OVER (ORDER BY {name}_id),
           NULL
    FROM i ANTI JOIN {stored} s USING ({name}_id)
    """


def key_lookup_sql(sales: str, prefix: str = "stored_dim") -> str:
    """Build SQL that adds the smallest surrogate key for each natural key in the table `sales`."""
    joins = [
        f"LEFT JOIN (SELECT {name}_id, min({name}_dim_key) AS {name}_dim_key "
        f"FROM {prefix}_{name} GROUP BY 1) USING ({name}_id)"
        for name in _DIMENSIONS
    ]
    return f"SELECT * FROM {sales} {' '.join(joins)}"


def star_join_sql(fact_table: str, prefix: str = "stored_dim") -> str:
    """Build a FROM clause that joins `fact_table` to the four dimensions."""
    joins = [
        f"LEFT JOIN {prefix}_{name} USING ({name}_dim_key)" for name in _DIMENSIONS
    ]
    return f"{fact_table} {' '.join(joins)}"


def _refreshed_dimension_ctes(include_stored: bool) -> str:
    return ", ".join(
        f"dim_{name} AS ({refreshed_dimension_sql(name, 'silver', include_stored, include_stored)})"
        for name in _DIMENSIONS
    )


def _latest_facts_sql(
    columns: str, silver_sql: str, candidates_sql: str, where: str = "true"
) -> str:
    """Build SQL that joins the latest facts to the dimensions refreshed from `silver_sql`.

    Stored and candidate facts with the same keys are ranked by `turn`, then by `batch_no`.
    """
    return f"""
    WITH silver AS MATERIALIZED ({silver_sql}), {_refreshed_dimension_ctes(True)},
    contenders AS (
        SELECT revenue, units_sold, {_KEYS}, batch_no, turn, status,
               max(batch_no) OVER (PARTITION BY {_KEYS}) AS last_batch
        FROM (
            SELECT *, 0 AS turn, 'uncorrected' AS status FROM stored_fact_sales
            UNION ALL BY NAME {candidates_sql})
    ),
    facts AS (
        FROM contenders WHERE {where}
        QUALIFY 1 = rank() OVER (PARTITION BY {_KEYS} ORDER BY turn DESC, batch_no DESC)
    )
    SELECT {columns} FROM {star_join_sql('facts', 'dim')}
    """


def _has_members_sql(*table_templates: str) -> str:
    """Build a predicate checking that each of a row's four natural keys is in one of the tables.

    `{name}` in a table template is replaced with the dimension name.
    """
    ids_sql = " UNION ".join(
        f"SELECT {{name}}_id FROM {table}" for table in table_templates
    )
    conditions = [f"{name}_id IN ({ids_sql.format(name=name)})" for name in _DIMENSIONS]
    return f"coalesce({' AND '.join(conditions)}, false)"


def refreshed_star_sql(columns: str, silver_sql: str, include_stored: bool) -> str:
    """Build SQL that selects `columns` from the joined star schema after merging `silver_sql`."""
    dimension_ctes = _refreshed_dimension_ctes(include_stored)
    join_condition = " AND ".join(
        f"s.{name}_dim_key IS NOT DISTINCT FROM i.{name}_dim_key"
        for name in _DIMENSIONS
    )
    return f"""
    WITH silver AS MATERIALIZED ({silver_sql}), {dimension_ctes},
    incoming AS (SELECT revenue, units_sold, {_KEYS} FROM ({key_lookup_sql('silver', 'dim')})),
    facts AS (
        SELECT * FROM incoming
        UNION ALL BY NAME
        SELECT * FROM stored_fact_sales s ANTI JOIN incoming i ON {join_condition} WHERE {include_stored}
    )
    SELECT {columns} FROM {star_join_sql('facts', 'dim')}
    """


def _successive_extracts_sql(initial_watermark: str) -> str:
    return f"""
    SELECT * FROM sales_data WHERE date_id IS NOT NULL AND coalesce(date_id > {initial_watermark}, true)
    UNION ALL
    SELECT * EXCLUDE (batch_no) FROM sales_increments i
    WHERE date_id IS NOT NULL AND coalesce(date_id > greatest(
        {initial_watermark},
        (SELECT max(date_id) FROM sales_data),
        (SELECT max(e.date_id) FROM sales_increments e WHERE e.batch_no < i.batch_no)), true)
    """


WAREHOUSE_SETUP = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS column_no, "
    f"'{column.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
    f"count({column.name}) AS filled_count FROM {table}"
    for table, schema in (
        ("sales_data", SALES_SCHEMA),
        ("water_mark", WATERMARK_SCHEMA),
    )
    for position, column in enumerate(schema, start=1)
)

INITIAL_EXTRACT = """
SELECT *, max(date_id) OVER () AS new_mark FROM sales_data WHERE date_id IS NOT NULL
"""

INCREMENTAL_EXTRACT = f"""
SELECT *, {STORED_WATERMARK} AS old_mark, max(date_id) OVER () AS new_mark
FROM sales_data WHERE {IS_PENDING}
"""

PENDING_ROWS = f"SELECT * FROM sales_data WHERE {IS_PENDING}"

SILVER_BUILD = f"SELECT *, {_DERIVED_COLUMNS} FROM sales_data"

MODEL_CATEGORIES = (
    f"SELECT DISTINCT model_id, {MODEL_CATEGORY} AS model_category FROM sales_data"
)

EXTRACT_TO_SILVER = (
    f"SELECT *, {_DERIVED_COLUMNS} FROM ({_successive_extracts_sql(STORED_WATERMARK)})"
)

LATE_ROWS_BACKFILL = f"""
WITH earlier AS (
    SELECT date_id, count(*) AS n FROM ({_successive_extracts_sql('NULL')}) GROUP BY 1
)
SELECT date_id, coalesce(n, 0) AS rows_before, count(*) AS rows_after,
       {TOTAL_REVENUE} AS revenue_after, count(*) <> coalesce(n, 0) AS recopied
FROM ({ALL_SALES}) LEFT JOIN earlier USING (date_id)
WHERE date_id IS NOT NULL GROUP BY date_id, n
"""

LATE_ROWS_TO_STAR = refreshed_star_sql(
    FLAT_COLUMNS, f"FROM ({ALL_SALES}) WHERE date_id IS NOT NULL", False
)

DIMENSIONS_INITIAL_LOAD = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name}_id AS member_id, {attribute} AS attribute, "
    f"{name}_dim_key AS dim_key FROM ({refreshed_dimension_sql(name, 'sales_data', False)})"
    for name, attribute in zip(
        _DIMENSIONS, (MODEL_CATEGORY, "branch_name", "dealer_name", "NULL"), strict=True
    )
)

DIM_MODEL_REFRESH = f"""
SELECT model_id, {MODEL_CATEGORY} AS model_category, model_dim_key, stored_key
FROM ({refreshed_dimension_sql('model', 'sales_data', True)})
"""

DIM_BRANCH_REFRESH = refreshed_dimension_sql("branch", "sales_data", True)

DIM_DEALER_REFRESH = refreshed_dimension_sql("dealer", "sales_data", True)

DIM_DATE_REFRESH = refreshed_dimension_sql("date", "sales_data", True)

MEMBER_KEYS = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name}_id AS member_id, min({name}_dim_key) AS dim_key, "
    f"count(stored_key) = 0 AS is_new FROM ({refreshed_dimension_sql(name, 'sales_data', True)}) "
    f"SEMI JOIN sales_data USING ({name}_id) GROUP BY {name}_id"
    for name in _DIMENSIONS
)

DENSE_SURROGATE_KEYS = f"SELECT * EXCLUDE (is_new) FROM ({MEMBER_KEYS}) WHERE is_new"

STAR_KEY_LOOKUP = (
    f"SELECT {_IDS}, {_FACT_COLUMNS} FROM ({key_lookup_sql('sales_data')})"
)

FACT_INITIAL_LOAD = refreshed_star_sql(
    f"{_FACT_COLUMNS}, {_IDS}", "FROM sales_data", False
)

FACT_INCREMENTAL_MERGE = refreshed_star_sql(
    f"{_FACT_COLUMNS}, {_IDS}", "FROM sales_increments", True
)

END_TO_END_REFRESH = refreshed_star_sql(
    FLAT_COLUMNS, f"FROM sales_data WHERE {IS_PENDING}", True
)

END_TO_END_SUCCESSIVE_RUNS = refreshed_star_sql(
    FLAT_COLUMNS, _successive_extracts_sql("NULL"), False
)

FACT_CORRECTIONS_MERGE = f"""
WITH contenders AS (
    SELECT revenue, units_sold, {_KEYS}, batch_no FROM ({key_lookup_sql('sales_increments')})
    WHERE COLUMNS('_dim_key') IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_fact_sales
)
SELECT {_FACT_COLUMNS}, batch_no FROM contenders
QUALIFY 1 = rank() OVER (PARTITION BY {_KEYS} ORDER BY batch_no DESC NULLS LAST)
"""

_LOADED_FACTS = f"SELECT *, 1 AS turn, 'uncorrected' AS status FROM ({key_lookup_sql('silver', 'dim')})"
_HAS_STORED_MEMBERS = _has_members_sql("stored_dim_{name}")
_HAS_LOADED_MEMBERS = _has_members_sql("stored_dim_{name}", f"({PENDING_ROWS})")

CORRECTED_AND_REPLAYED_STAR = _latest_facts_sql(
    f"{_IDS}, branch_name, dealer_name, revenue, units_sold, batch_no",
    "FROM sales_data",
    f"""{_LOADED_FACTS} UNION ALL BY NAME
    SELECT *, 2 AS turn FROM ({key_lookup_sql('sales_increments')}) WHERE {_HAS_STORED_MEMBERS}""",
)

_FACTS_AFTER_RETRY = _latest_facts_sql(
    f"{_IDS}, revenue, units_sold, batch_no, status",
    PENDING_ROWS,
    f"""{_LOADED_FACTS} UNION ALL BY NAME
    SELECT *, 2 AS turn, if({_HAS_STORED_MEMBERS}, 'applied', 'retried') AS status
    FROM ({key_lookup_sql('sales_increments', 'dim')}) WHERE {_HAS_LOADED_MEMBERS}""",
)

CORRECTIONS_AFTER_RETRY = f"""
FROM ({_FACTS_AFTER_RETRY})
UNION ALL
SELECT {_IDS}, revenue, units_sold, batch_no, 'waiting'
FROM sales_increments WHERE NOT {_HAS_LOADED_MEMBERS}
"""

FACTS_WITHOUT_SECOND_DELIVERY = _latest_facts_sql(
    f"{_IDS}, revenue, units_sold, batch_no, last_batch IS NOT DISTINCT FROM 2 AS restored",
    "FROM sales_increments",
    f"SELECT *, 1 AS turn FROM ({key_lookup_sql('silver', 'dim')})",
    where="batch_no IS DISTINCT FROM 2",
)

_REPAIRED_KEYS = [
    f"""CASE WHEN f.{name}_dim_key IN (SELECT {name}_dim_key FROM stored_dim_{name}) THEN (
        SELECT min(twin.{name}_dim_key)
        FROM stored_dim_{name} own JOIN stored_dim_{name} twin USING ({name}_id)
        WHERE own.{name}_dim_key = f.{name}_dim_key
    ) ELSE f.{name}_dim_key END AS {name}_dim_key"""
    for name in _DIMENSIONS
]

DUPLICATE_MEMBER_REPAIR = f"""
SELECT * EXCLUDE (old_keys), old_keys IS DISTINCT FROM [{_KEYS}] AS rekeyed
FROM (
    SELECT revenue, units_sold, [{_KEYS}] AS old_keys, {', '.join(_REPAIRED_KEYS)}
    FROM stored_fact_sales f
)
"""

DEALER_TOTALS = f"""
WITH facts AS (
    SELECT * FROM (FROM sales_data UNION ALL BY NAME FROM sales_increments)
    QUALIFY 1 = rank() OVER (PARTITION BY {_IDS} ORDER BY batch_no DESC NULLS LAST)
)
SELECT dealer_id, count(*) AS fact_count, {TOTAL_REVENUE} AS total_revenue,
       {TOTAL_UNITS} AS total_units, max(batch_no) AS last_batch
FROM facts GROUP BY dealer_id
"""
