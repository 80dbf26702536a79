"""Independent DuckDB SQL reference implementations of the data quality queries."""

from starmart.functions.equivalent_sql import SALE_DATE, TOTAL_REVENUE, TOTAL_UNITS
from starmart.model import SALES_COLUMNS, SALES_SCHEMA
from starmart.plans.equivalent_sql import IS_PENDING, STORED_WATERMARK, key_lookup_sql

_DIMENSIONS = ("model", "branch", "dealer", "date")
_DIMENSIONS_WITH_NAMES = ("branch", "dealer")
_KEYS = "model_dim_key, branch_dim_key, dealer_dim_key, date_dim_key"
_FIELD_PATTERN = r'("([^"\\]|\\.)*"|[^",]*)'
_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}" for name in SALES_COLUMNS
)

CHECKED_LINES = rf"""
WITH bare AS (SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM sales_csv_lines),
headers AS (
    SELECT file_name, string_split(record, ',') AS header FROM bare
    WHERE line_no = 1 AND list_sort(string_split(record, ',')) = {sorted(SALES_COLUMNS)}
),
split AS (
    SELECT *, [
        nullif(CASE WHEN starts_with(f, '"')
               THEN regexp_replace(substring(f, 2, length(f) - 2), '\\(["\\])', '\1', 'g')
               ELSE f END, '')
        FOR f IN regexp_extract_all(record || ',', '(?s){_FIELD_PATTERN},', 1)
    ] AS fields
    FROM bare LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND record <> ''
),
named AS (
    SELECT *, {_FIELDS_BY_NAME},
           [coalesce(trim(n, ' '), '0')
            FOR n IN [revenue, units_sold, sale_day, sale_month, sale_year]] AS numbers
    FROM split
)
SELECT *, [TRY_CAST(split_part(n, '.', 1) AS BIGINT) FOR n IN numbers] AS wholes,
    CASE WHEN header IS NULL THEN 'header'
         WHEN NOT regexp_full_match(record, '(?s){_FIELD_PATTERN}(,{_FIELD_PATTERN}){{11}}') THEN 'fields'
         WHEN NOT list_bool_and([regexp_full_match(n, '[+-]?[0-9]+([.][0-9]+)?') FOR n IN numbers])
             THEN 'number'
         WHEN list_count(wholes) < 5 OR wholes[3] NOT BETWEEN 0 AND 255
             OR wholes[4] NOT BETWEEN 0 AND 255 OR wholes[5] NOT BETWEEN -32768 AND 32767
             THEN 'range'
    END AS reason
FROM named
"""

FAILING_LINES = f"""
SELECT file_name, line_no, line_text, reason FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL
"""

DUPLICATE_FILES = r"""
WITH records AS (
    SELECT file_name, regexp_replace(line_text, '\r\z', '') AS record
    FROM sales_csv_lines WHERE line_no <> 1
),
contents AS (
    SELECT file_name, count(*) AS record_count, list(record ORDER BY record) AS content
    FROM records WHERE record <> '' GROUP BY 1
)
SELECT file_name, record_count, min(file_name) OVER (PARTITION BY content) AS first_file,
       first_file <> file_name AS is_resent
FROM contents
"""

SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           CAST(min(v) AS VARCHAR) AS min_value, CAST(max(v) AS VARCHAR) AS max_value,
           CAST({'max(length(v))' if column.dataType.typeName() == 'string' else 'NULL'} AS INT)
               AS max_length
    FROM (SELECT {column.name} AS v FROM sales_data)
    """ for column in SALES_SCHEMA)

SOURCE_VALIDATION = f"""
SELECT *,
    list_bool_or([coalesce(trim(id, ' '), '') = ''
                  FOR id IN [branch_id, dealer_id, model_id, date_id]]) AS missing_id,
    revenue IS NULL OR units_sold IS NULL AS missing_measure,
    units_sold IS NOT DISTINCT FROM 0 AS zero_units,
    {SALE_DATE} IS NULL AS bad_date,
    NOT (missing_id OR missing_measure OR zero_units OR bad_date) AS is_valid
FROM sales_data
"""

DISTINCT_SALES = """
SELECT * EXCLUDE (batch_no), count(*) AS copies, min(batch_no) AS first_batch
FROM (SELECT 0 AS batch_no, * FROM sales_data UNION ALL BY NAME FROM sales_increments)
GROUP BY ALL
"""

FACT_KEY_CONFLICTS = """
SELECT branch_id, dealer_id, model_id, date_id, count(*) AS row_count,
       count(DISTINCT [revenue, units_sold]) AS measure_variants,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM sales_data GROUP BY ALL HAVING count(*) > 1
"""

EXTRACT_BACKLOG = f"""
SELECT {STORED_WATERMARK} AS last_load, max(date_id) AS max_date,
       count(*) FILTER (pending) AS pending_rows,
       count(DISTINCT date_id) FILTER (pending) AS pending_labels,
       count(date_id) FILTER (NOT pending) AS passed_rows,
       count(*) - count(date_id) AS unlabelled_rows
FROM (SELECT date_id, {IS_PENDING} AS pending FROM sales_data)
"""

SKIPPED_LATE_ROWS = f"""
WITH arrivals AS (
    SELECT *, greatest(
        {STORED_WATERMARK},
        (SELECT max(date_id) FROM sales_data),
        (SELECT max(e.date_id) FROM sales_increments e WHERE e.batch_no < i.batch_no)
    ) AS mark_at_arrival
    FROM sales_increments i
)
SELECT *, CASE WHEN date_id IS NULL THEN 'no_label' WHEN date_id = mark_at_arrival THEN 'at_mark'
               ELSE 'below_mark' END AS reason
FROM arrivals WHERE date_id IS NULL OR date_id <= mark_at_arrival
"""

MEMBER_NAME_VARIANTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, {name}_id AS member_id, {name}_name AS member_name,
           count(*) AS row_count, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
           count(*) OVER (PARTITION BY {name}_id) AS variant_count
    FROM sales_data GROUP BY {name}_id, {name}_name
    """ for name in _DIMENSIONS_WITH_NAMES)

# Compare all pairs of names. Two distinct names have edit distance 1 if they match after skipping
# one character, in either or both, at the first position where they differ.
MISSPELT_BRANCH_NAMES = """
WITH names AS MATERIALIZED (
    SELECT branch_name AS name, length(branch_name) AS size, count(*) AS n,
           coalesce(list(DISTINCT branch_id) FILTER (branch_id IS NOT NULL), []) AS ids
    FROM sales_data WHERE branch_name IS NOT NULL GROUP BY 1
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
           list_has_any(a.ids, b.ids) AS same_branch,
           list_position([substring(a.name, i, 1) = substring(b.name, i, 1)
                          FOR i IN generate_series(1, a.size + 1)], false) AS place
    FROM names a JOIN names b ON a.name < b.name AND abs(a.size - b.size) <= 1
    WHERE left(a.name, a.size // 3) = left(b.name, a.size // 3)
       OR right(a.name, a.size // 3) = right(b.name, a.size // 3)
)
SELECT * EXCLUDE (place) FROM pairs
WHERE substring(name_a, place + 1) IN (substring(name_b, place + 1), substring(name_b, place))
   OR substring(name_a, place) = substring(name_b, place + 1)
"""

DEALER_NAME_HISTORY = """
WITH named AS (
    SELECT dealer_id, date_id, max(dealer_name) AS dealer_name FROM sales_data
    WHERE dealer_id IS NOT NULL AND date_id IS NOT NULL AND dealer_name IS NOT NULL GROUP BY 1, 2
),
starts AS (
    SELECT * FROM named QUALIFY dealer_name IS DISTINCT FROM
        lag(dealer_name) OVER (PARTITION BY dealer_id ORDER BY date_id)
)
SELECT dealer_id, CAST(row_number() OVER w AS INT) AS version_no, dealer_name,
       date_id AS valid_from, lead(date_id) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY dealer_id ORDER BY date_id)
"""

DEALER_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT dealer_id, nullif(regexp_replace(trim(translate(dealer_name,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g'), '')
        AS name
    FROM sales_data WHERE dealer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.dealer_id AS a, b.dealer_id AS b FROM uses a JOIN uses b USING (name)),
reach AS (
    SELECT dealer_id, dealer_id AS reached FROM uses
    UNION
    SELECT dealer_id, b FROM reach JOIN links ON reached = a
)
SELECT dealer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""

STAR_INTEGRITY = " UNION ALL ".join(f"""(
    WITH d AS (SELECT {name}_dim_key AS k, {name}_id AS id FROM stored_dim_{name}),
         f AS (SELECT {name}_dim_key AS k FROM stored_fact_sales)
    SELECT '{name}' AS dimension,
        (SELECT count(*) FROM d) AS member_rows,
        (SELECT count(*) FROM d WHERE id IS NULL) AS null_id_rows,
        (SELECT count(id) FROM (SELECT id FROM d GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
        (SELECT count(*) FROM d ANTI JOIN f USING (k)) AS unused_rows,
        (SELECT count(*) FROM f WHERE k IS NULL) AS null_key_facts,
        (SELECT count(k) FROM f ANTI JOIN d USING (k)) AS orphan_facts,
        (SELECT count(*) FROM f SEMI JOIN d USING (k)) AS matched_facts
    )""" for name in _DIMENSIONS)

SOURCE_FACT_RECONCILIATION = f"""
WITH s AS (
    SELECT date_id, [count(*), {TOTAL_REVENUE}, {TOTAL_UNITS}] AS v FROM sales_data GROUP BY 1
),
f AS (
    SELECT date_id, [count(*), {TOTAL_REVENUE}, {TOTAL_UNITS}] AS v
    FROM stored_fact_sales LEFT JOIN stored_dim_date USING (date_dim_key) GROUP BY 1
)
SELECT coalesce(s.date_id, f.date_id) AS date_id,
       coalesce(s.v[1], 0) AS source_rows, coalesce(f.v[1], 0) AS fact_rows,
       coalesce(s.v[2], 0) AS source_revenue, coalesce(f.v[2], 0) AS fact_revenue,
       coalesce(s.v[3], 0) AS source_units, coalesce(f.v[3], 0) AS fact_units,
       CASE WHEN f.v IS NULL THEN 'source_only' WHEN s.v IS NULL THEN 'fact_only'
            WHEN s.v = f.v THEN 'equal' ELSE 'different' END AS status
FROM s FULL JOIN f ON s.date_id IS NOT DISTINCT FROM f.date_id
"""

DIMENSION_CHANGE_SET = " UNION ALL ".join(f"""(
    WITH i AS (
        SELECT {name}_id AS id, {name}_name AS new_name FROM sales_data WHERE {name}_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {name}_id ORDER BY date_id DESC NULLS LAST, {name}_name DESC NULLS LAST)
    )
    SELECT '{name}' AS dimension, coalesce({name}_id, id) AS member_id,
           {name}_dim_key AS stored_key, {name}_name AS old_name, new_name,
           CASE WHEN stored_key IS NULL THEN 'insert' WHEN id IS NULL THEN 'absent'
                WHEN old_name IS NOT DISTINCT FROM new_name THEN 'unchanged'
                ELSE 'update' END AS action
    FROM stored_dim_{name} FULL JOIN i ON {name}_id = id
    )""" for name in _DIMENSIONS_WITH_NAMES)

_AGGREGATES_BY_KEY = f"""
{_KEYS}, count(*) AS n, {TOTAL_REVENUE} AS revenue_sum, {TOTAL_UNITS} AS units_sum,
list_sort(list(CAST([revenue, units_sold] AS VARCHAR))) AS measures
"""

FACT_CHANGE_SET = f"""
WITH i AS (
    SELECT {_AGGREGATES_BY_KEY} FROM ({key_lookup_sql('sales_data')})
    WHERE COLUMNS('_dim_key') IS NOT NULL GROUP BY {_KEYS}
),
s AS (SELECT {_AGGREGATES_BY_KEY} FROM stored_fact_sales GROUP BY {_KEYS})
SELECT {_KEYS}, i.n AS incoming_rows, coalesce(s.n, 0) AS stored_rows,
       CASE WHEN s.n IS NULL THEN 'insert' WHEN i.measures = s.measures THEN 'unchanged'
            ELSE 'update' END AS action,
       i.revenue_sum - coalesce(s.revenue_sum, 0) AS revenue_change,
       i.units_sum - coalesce(s.units_sum, 0) AS units_change
FROM i LEFT JOIN s USING ({_KEYS})
"""
