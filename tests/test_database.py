from collections import Counter
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from starmart.model import LABEL, WATERMARK_FIELDS, WATERMARK_SCHEMA, SALES_FIELDS
from starmart.plans.extract import DatabaseWatermarkStore, DatabaseSource, get_watermark
from starmart.plans.load import load_files
from starmart.plans.refresh import refresh_silver
from starmart.sources.database import (
    Database,
    get_configured_database,
    create_embedded_database,
    unique_table_name,
)
from tests.helpers import (
    HEADER,
    collect_multiset,
    make_csv_line,
    make_df,
    make_sale,
    stopped_at,
    write_lines,
)
from tests.odd_tables import make_labels


@pytest.fixture(scope="module")
def database(spark):
    return create_embedded_database(spark)


@pytest.fixture
def table():
    return unique_table_name("sales")


def test_retried_task_does_not_insert_duplicates(spark, database, table):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        original_jdbc(writer, url, name, "append", properties)

    rows = [make_sale(), make_sale(), make_sale(branch_name=None)]
    with patch.object(DataFrameWriter, "jdbc", write_twice):
        database.append(make_df(spark, rows), table, SALES_FIELDS)
    expected = Counter(tuple(row.values()) for row in rows)
    assert collect_multiset(database.read(table, SALES_FIELDS, LABEL)) == expected


def test_interrupted_append_leaves_no_rows_or_staging_table(spark, database, table):
    with stopped_at(Database, "query"):
        database.append(make_df(spark, [make_sale()]), table, SALES_FIELDS)
    assert database.query(f"SELECT * FROM {table}").isEmpty()
    tables_df = database.query("SELECT TABLENAME FROM SYS.SYSTABLES")
    assert [name for name in collect_multiset(tables_df) if table.upper() in name] == [
        table.upper()
    ]


@pytest.mark.parametrize("hot_label", ["DT150", None])
def test_read_partitions_are_balanced_despite_label_skew(
    spark, database, table, hot_label
):
    rows = [make_sale(date_id=f"DT{n}", revenue=n) for n in range(300)]
    rows += [make_sale(date_id=hot_label, revenue=n * 100) for n in range(-250, 250)]
    database.append(make_df(spark, rows), table, SALES_FIELDS)
    result_df = database.read(table, SALES_FIELDS, LABEL)
    assert collect_multiset(result_df) == Counter(tuple(row.values()) for row in rows)
    assert (
        max(collect_multiset(result_df, spark_partition_id()).values()) <= len(rows) / 4
    )


def test_database_compares_labels_by_code_point(spark, database, table):
    sorted_labels = sorted(label for label in make_labels("D") if label is not None)
    sales_df = make_df(
        spark, [make_sale(date_id=label) for label in [None, *sorted_labels]]
    )
    database.append(sales_df, table, SALES_FIELDS)
    assert database.greatest(table, LABEL) == sorted_labels[-1]
    for index, lower_bound in enumerate(sorted_labels):
        predicate = database.range_condition(
            LABEL, above=lower_bound, up_to=sorted_labels[-2]
        )
        matched_labels = collect_multiset(
            database.query(f"SELECT * FROM {table} WHERE {predicate}"), LABEL
        )
        assert sorted(matched_labels) == sorted_labels[index + 1 : -1]


def test_files_load_into_silver_via_database_table(
    database, table, warehouse, tmp_path
):
    source = DatabaseSource(database, table)
    for labels in (["D1", "D2"], ["D1", "D2", "D2 ", ""]):
        write_lines(
            tmp_path / "sales.csv",
            [HEADER, *[make_csv_line(date_id=label) for label in labels]],
        )
        load_files(tmp_path / "sales.csv", source, warehouse.rejected_lines)
        refresh_silver(warehouse, source)
    refresh_silver(warehouse, source)
    assert collect_multiset(warehouse.silver.read(), LABEL) == {
        "D1": 1,
        "D2": 1,
        "D2 ": 1,
    }
    assert get_watermark(warehouse.mark.read()) == "D2 "


@pytest.mark.parametrize("marks", [[], [("A",), (None,)]], ids=["no row", "two rows"])
def test_database_watermark_recovers_from_interruption_after_copy(
    spark, database, table, warehouse, marks
):
    source = DatabaseSource(database, table)
    watermark_table = f"{table}_mark"
    database.append(
        make_df(spark, marks, WATERMARK_SCHEMA), watermark_table, WATERMARK_FIELDS
    )
    warehouse.mark = DatabaseWatermarkStore(database, watermark_table, warehouse.bronze)
    for first_label, second_label in (("B", "C"), ("D", "O'Neil")):
        source.append(make_df(spark, [make_sale(date_id=first_label)]))
        with stopped_at(Database, "set_everywhere"):
            refresh_silver(warehouse, source)
        source.append(make_df(spark, [make_sale(date_id=second_label)]))
        refresh_silver(warehouse, source)
    assert collect_multiset(warehouse.silver.read(), LABEL) == dict.fromkeys(
        ["B", "C", "D", "O'Neil"], 1
    )
    assert collect_multiset(database.query(f"SELECT * FROM {watermark_table}")) == {
        "O'Neil": max(len(marks), 1)
    }


def test_table_is_created_only_when_missing(database):
    execute_patch = patch.object(
        Database, "execute", autospec=True, side_effect=Database.execute
    )
    with execute_patch as mock_execute, pytest.raises(Py4JJavaError):
        database.create_table("no valid name", SALES_FIELDS)
    assert mock_execute.call_count == 1


def test_text_columns_use_nvarchar_on_sql_server(spark):
    # Dummy URL; no connection is opened.
    sql_server = Database(spark, "jdbc:sqlserver://db.example")
    assert sql_server._sql_type(SALES_FIELDS[0]) == "NVARCHAR(400)"


def test_database_is_configured_from_session_conf(spark, database):
    session = spark.newSession()
    assert get_configured_database(session) is None
    # The password is a dummy test value.
    for key, value in {
        "url": database.url,
        "connections": "3",
        "password": "made-up",
    }.items():
        session.conf.set(f"spark.starmart.jdbc.{key}", value)
    configured_db = get_configured_database(session)
    assert (configured_db.url, configured_db.connections) == (database.url, 3)
    assert configured_db.options == {"password": "made-up"}
    assert "made-up" not in repr(configured_db)


def test_embedded_database_rejects_remote_folder(spark, tmp_path):
    remote_folder_patch = patch(
        "starmart.sources.database.ScratchFolder", return_value=f"hdfs://a{tmp_path}"
    )
    with remote_folder_patch, pytest.raises(ValueError, match="local folder"):
        create_embedded_database(spark)
    assert not list(tmp_path.iterdir())
