"""Field definitions for source records, and conversion from strings to the declared types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, when
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starmart.functions.delimited import is_number, truncate_to_long


@dataclass(frozen=True)
class TextField:
    """A string column of at most `max_length` code points."""

    name: str
    max_length: int
    data_type = StringType()

    def convert(self, text: Column) -> Column:
        """Truncate the string to `max_length`, leaving it otherwise unchanged."""
        return substring(text, 1, self.max_length)


@dataclass(frozen=True)
class IntegerField:
    """An integer column with values from `low` to `high`, inclusive."""

    name: str
    data_type: DataType
    low: int
    high: int

    def convert(self, text: Column) -> Column:
        """Parse a number, truncating any fraction. Return null if malformed or out of range."""
        value = truncate_to_long(text)
        is_valid = is_number(text) & value.between(self.low, self.high)
        return when(is_valid, value).cast(self.data_type)


Field = TextField | IntegerField


def schema_from_fields(fields: Sequence[Field]) -> StructType:
    """Build a Spark schema from the fields. Every column is nullable."""
    return StructType([StructField(field.name, field.data_type) for field in fields])


def convert_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Convert string columns, matched by name, to their declared types. Keep other columns."""
    return df.withColumns(
        {field.name: field.convert(col(field.name)) for field in fields}
    )
