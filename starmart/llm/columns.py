"""Column expressions that the text operators share. All of them run inside the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# A word is a run of anything but ASCII white space, which is also how `bytes.split` sees it.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """The text, or the empty text in place of null. Bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def find_matches(text: Column | str, pattern: str) -> Column:
    """All matches of a pattern, in order; none in a null text."""
    return regexp_extract_all(text_or_empty(text), lit(pattern), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once per row.

    An expression that is used inside a lambda is otherwise computed anew for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_windows(
    items: Column, size: int, function: Callable[[Column], Column]
) -> Column:
    """`function(start)` for the start, from 0, of every run of `size` consecutive items."""
    last = F.size(items) - size
    starts = when(last >= 0, sequence(lit(0), last)).otherwise(array())
    return transform(starts, lambda start: function(start))


def window_at(items: Column, start: Column, size: int) -> list[Column]:
    """The `size` items from `start` on, without copying the array; null beyond its end."""
    return [get(items, start + step if step else start) for step in range(size)]
