"""Exhaustively compare split_record with a character-by-character parser on short inputs."""

from itertools import product

from pyspark.sql.functions import col

from starmart.functions.delimited import split_record
from tests.helpers import make_df


def parse_record(text):
    """Return the fields of a record, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "escape":
            fields[-1] += character if character in '"\\' else f"\\{character}"
            state = "quoted"
        elif state == "quoted":
            state = {"\\": "escape", '"': "closed"}.get(character, "quoted")
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state in ("quoted", "escape") else fields


def test_split_record_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('$,"\\\r', repeat=length)
    ]
    records_df = make_df(spark, [(text,) for text in texts], "record string")
    actual = dict(records_df.select("record", split_record(col("record"))).collect())
    assert actual == {text: parse_record(text) for text in texts}
