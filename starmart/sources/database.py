"""Parallel JDBC reads and writes for relational database tables."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, monotonically_increasing_id

from starmart.fields import Field, IntegerField, TextField
from starmart.lake.scratch import ScratchFolder, discarding_steps, materialize
from starmart.operators.ordering import with_preceding_aggregates

SETTINGS_PREFIX = "spark.starmart.jdbc."

# Amounts tend to be multiples of 100, so take them modulo a small prime to spread them evenly.
_SCATTER_PRIME = 251
_ROW_NO = "row_no"
# Unicode types for databases whose VARCHAR is limited to a code page, keyed by JDBC subprotocol.
_UNICODE_TEXT_TYPES = {"sqlserver": "NVARCHAR({length})", "sap": "NVARCHAR({length})"}
# SQLSTATE codes that common databases return when a table does not exist.
_TABLE_NOT_FOUND_SQLSTATES = {"42S02", "42P01", "42X05", "42704", "S0002"}


@dataclass(frozen=True)
class Database:
    """A JDBC database that every executor can reach at `url`.

    `options` are JDBC connection properties, such as user and password. At most `connections`
    tasks use the database concurrently. `text_type` is the SQL type for a string of `{length}`
    UTF-16 code units; it defaults to the vendor's type with full Unicode support.
    `exact_order` is a SQL template that makes `{text}` compare by code point, including trailing
    spaces; the default assumes a binary collation without padding.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None
    exact_order: str = "{text}"

    def create_table(self, table: str, fields: Sequence[Field]) -> None:
        """Create a table without keys or constraints if it does not exist."""
        try:
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not self._is_missing_table(error.java_exception):
                raise
            column_defs = [
                f"{self._quoted(column.name)} {self._sql_type(column)}"
                for column in fields
            ]
            self.execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")

    @discarding_steps()
    def append(self, df: DataFrame, table: str, fields: Sequence[Field]) -> None:
        """Append `df` atomically, writing each row exactly once. Duplicate input rows are kept.

        A retried task inserts its rows again, so tasks write rows with unique IDs to a staging
        table. A single statement then deduplicates them and inserts them into the target table.
        Strings longer than their column are truncated.
        """
        self.create_table(table, fields)
        numbered_df = materialize(
            df.select(*map(_typed, fields))
            .repartition(self.connections)
            .withColumn(_ROW_NO, monotonically_increasing_id())
        )
        staging_table = unique_table_name(f"{table}_load")
        self._insert(numbered_df.limit(0), staging_table, "errorifexists")
        try:
            self._insert(numbered_df, staging_table, "append")
            staged_count = self.query(
                f"SELECT COUNT(*) AS row_count FROM {staging_table}"
            ).first()[0]
            quantifier = "ALL" if staged_count == numbered_df.count() else "DISTINCT"
            names = [self._quoted(column.name) for column in fields]
            cast_exprs = [
                f"CAST({name} AS {self._sql_type(column)}) AS {name}"
                for name, column in zip(names, fields, strict=True)
            ]
            self.execute(
                f"INSERT INTO {table} ({', '.join(names)}) SELECT {', '.join(names)} FROM "
                f"(SELECT {quantifier} {self._quoted(_ROW_NO)}, {', '.join(cast_exprs)} "
                f"FROM {staging_table}) staged"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, statement: str) -> None:
        """Execute a single statement in its own transaction."""
        jvm = self.spark._jvm
        properties = jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(self.url, "unused", properties)
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.createStatement().execute(statement)

    def set_everywhere(self, table: str, column: str, value: str) -> None:
        """Update a string column in every row of a control table, or insert a row if empty."""
        quoted_col = self._quoted(column)
        literal = self._literal(value)
        if self.query(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]:
            self.execute(f"UPDATE {table} SET {quoted_col} = {literal}")
        else:
            self.execute(f"INSERT INTO {table} ({quoted_col}) VALUES ({literal})")

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database. The result should be small, as one task reads it."""
        reader = self.spark.read.format("jdbc").options(**self.options)
        return reader.load(url=self.url, query=statement)

    def greatest(self, table: str, column: str) -> str | None:
        """Return the maximum of a string column in code point order, computed by the database."""
        quoted_col = self._quoted(column)
        sort_key = self.exact_order.format(text=quoted_col)
        return self.query(
            f"SELECT MAX({quoted_col}) AS greatest_value FROM {table} "
            f"WHERE {sort_key} = (SELECT MAX({sort_key}) FROM {table})"
        ).first()[0]

    def range_condition(self, column: str, above: str | None, up_to: str | None) -> str:
        """Build the SQL predicate `above < column <= up_to`, excluding nulls. None is unbounded."""
        quoted_col = self._quoted(column)
        bound_predicates = [
            f"{self.exact_order.format(text=quoted_col)} {operator} "
            f"{self.exact_order.format(text=self._literal(bound))}"
            for operator, bound in ((">", above), ("<=", up_to))
            if bound is not None
        ]
        return " AND ".join([f"{quoted_col} IS NOT NULL", *bound_predicates])

    def read(
        self, table: str, fields: Sequence[Field], split_by: str, where: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows matching `where` in balanced partitions, cast to their declared types.

        No primary key is required. The read is range-partitioned on the string column `split_by`.
        A skewed value that spans several partitions is split further on the first integer field.
        """
        predicates = [
            f"({where}) AND {predicate}"
            for predicate in self._shares(table, fields, split_by, where)
        ]
        properties = {"fetchsize": "10000", **self.options}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        return df.select(*map(_typed, fields))

    def _shares(
        self, table: str, fields: Sequence[Field], split_by: str, where: str
    ) -> list[str]:
        """Build partition predicates so each row matches exactly one, regardless of collation."""
        quoted_col = self._quoted(split_by)
        *upper_bounds, (_, num_tail_partitions) = self._share_ends(
            table, split_by, where
        ) or [(None, 1)]
        predicates, exclusions = [], ["1 = 1"]
        for upper_bound, num_partitions in upper_bounds:
            bound_predicate = f"{quoted_col} IS NULL"
            if upper_bound is not None:
                bound_predicate = (
                    f"{bound_predicate} OR {quoted_col} <= {self._literal(upper_bound)}"
                )
            predicates += self._divided(
                [*exclusions, f"({bound_predicate})"], fields, num_partitions
            )
            exclusions.append(f"NOT ({bound_predicate})")
        return predicates + self._divided(exclusions, fields, num_tail_partitions)

    @discarding_steps()
    def _share_ends(
        self, table: str, split_by: str, where: str
    ) -> list[tuple[str | None, int]]:
        """Return up to `connections` range upper bounds, each with its number of partitions."""
        quoted_col = self._quoted(split_by)
        counts_df = materialize(
            self.query(
                f"SELECT {quoted_col}, COUNT(*) AS row_count FROM {table} "
                f"WHERE {where} GROUP BY {quoted_col}"
            ).toDF("value", "rows")
        )
        total_rows = counts_df.agg(F.sum("rows")).first()[0]

        def get_partition_index(row_offset: Column) -> Column:
            return floor(row_offset * self.connections / lit(total_rows))

        offset, row_count = col("before"), col("rows")
        bounds_df = (
            with_preceding_aggregates(counts_df, ["value"], sums={"before": row_count})
            .withColumn(
                "parts",
                get_partition_index(offset + row_count) - get_partition_index(offset),
            )
            .filter(col("parts") > 0)
            .select("before", "value", "parts")
        )
        return [
            (value, num_partitions)
            for _, value, num_partitions in sorted(bounds_df.collect())
        ]

    def _divided(
        self, conditions: list[str], fields: Sequence[Field], num_partitions: int
    ) -> list[str]:
        predicate = " AND ".join(conditions)
        integer_cols = [
            column.name for column in fields if isinstance(column, IntegerField)
        ]
        if num_partitions == 1 or not integer_cols:
            return [predicate]
        # Compute the remainder with integer division, because MOD and % are not portable.
        value = f"COALESCE({self._quoted(integer_cols[0])}, 0)"
        prime = _SCATTER_PRIME
        remainder = f"ABS({value} - {value} / {prime} * {prime})"
        return [
            f"{predicate} AND {remainder} >= {low} AND {remainder} < {high}"
            for low, high in pairwise(
                prime * i // num_partitions for i in range(num_partitions + 1)
            )
        ]

    def _is_missing_table(self, error) -> bool:
        is_sql_exception = is_instance_of(
            self.spark.sparkContext._gateway, error, "java.sql.SQLException"
        )
        return is_sql_exception and error.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES

    def _insert(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, mode=mode, properties=dict(self.options))

    def _sql_type(self, column: Field) -> str:
        if isinstance(column, TextField):
            vendor = self.url.split(":")[1]
            text_type = self.text_type or _UNICODE_TEXT_TYPES.get(
                vendor, "VARCHAR({length})"
            )
            return text_type.format(length=2 * column.max_length)
        return column.data_type.simpleString()

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _literal(self, value: str) -> str:
        return self._dialect.compileValue(value)

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database that the session names in `spark.starmart.jdbc.url`, if it names one.

    Further settings with that prefix are `connections`, `text_type`, `exact_order`, or else
    connection properties such as `user`.
    """
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    database_kwargs = {
        key: settings.pop(key)
        for key in ("url", "text_type", "exact_order")
        if key in settings
    }
    connections = int(settings.pop("connections", Database.connections))
    return Database(spark, options=settings, connections=connections, **database_kwargs)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an Apache Derby database in Spark's JVM, for experiments and tests in local mode."""
    if not spark.sparkContext._jsc.sc().isLocal():
        raise ValueError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    scheme, _, database_dir = str(ScratchFolder(spark, "database")).partition(":")
    if scheme != "file":
        raise ValueError(
            f"An embedded database needs a local folder; set {SETTINGS_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    # Derby ignores trailing spaces and compares UTF-16 code units. Comparing null-terminated
    # UTF-8 bytes gives code point order instead.
    database = Database(
        spark,
        f"jdbc:derby:{database_dir}/sales;create=true",
        text_type="VARCHAR(32000)",
        exact_order="UTF8_BYTES({text} || '\0')",
    )
    database.execute(
        "CREATE FUNCTION UTF8_BYTES(text VARCHAR(32672)) RETURNS VARCHAR(32672) FOR BIT DATA "
        "LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT "
        "EXTERNAL NAME 'org.apache.commons.codec.binary.StringUtils.getBytesUtf8'"
    )
    return database


def get_or_create_database(spark: SparkSession) -> Database:
    """Return the configured database, or create an embedded one if none is configured."""
    return get_configured_database(spark) or create_embedded_database(spark)


def unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions with earlier runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _typed(column: Field) -> Column:
    return col(column.name).cast(column.data_type).alias(column.name)
