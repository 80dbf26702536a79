"""Date expressions over the reported day, month and year, and date label partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    floor,
    last_day,
    left,
    length,
    lit,
    make_date,
    pmod,
    weekday,
    when,
    xxhash64,
)

FIRST_YEAR = 1970
LAST_YEAR = 2099
DATE_PARTS = ("sale_year", "sale_month", "sale_day")

LABEL_BLOCKS = 256


def has_calendar_month() -> Column:
    """Return true if the reported year is in the supported range and the month is valid."""
    return col("sale_year").between(FIRST_YEAR, LAST_YEAR) & col("sale_month").between(
        1, 12
    )


def sale_date() -> Column:
    """Return the sale date, or null if it is invalid or outside the supported year range."""
    # The conditions are nested because make_date raises on parts that are out of range.
    days_in_month = dayofmonth(last_day(make_date("sale_year", "sale_month", lit(1))))
    date = when(col("sale_day").between(1, days_in_month), make_date(*DATE_PARTS))
    return when(has_calendar_month(), date)


def month_number() -> Column:
    """Return the sale month as a sequential index, so that differences are in months."""
    return col("sale_year").cast("int") * 12 + col("sale_month") - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from `month_number`."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return date_sub(date, weekday(date))


def label_block(label: str = "date_id") -> Column:
    """Return a hash partition number for a label, ignoring its last two characters.

    Labels are sequential, so about 100 consecutive labels share a partition and repairing a few
    labels rewrites only a few partitions. Hashing keeps arbitrary label values out of directory
    names.
    """
    prefix = left(col(label), length(label) - 2)
    return pmod(xxhash64(prefix), lit(LABEL_BLOCKS))
