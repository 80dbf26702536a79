"""Locale-independent text normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, translate, trim


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, then trim and collapse spaces. Empty results become null."""
    normalized = regexp_replace(trim(ascii_lower(name)), " {2,}", " ")
    return nullif(normalized, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))
