"""Generate a small synthetic dataset in which nearly every value is an edge case."""

import random

from pyspark.sql.types import StructType

from starmart.model import DELIVERY_SCHEMA, DIMENSIONS, WATERMARK_SCHEMA, SALES_COLUMNS
from starmart.sources.datasets import CSV_LINES_SCHEMA, STORED_FACT_SCHEMA
from tests.helpers import HEADER, make_csv_line, make_sale, write_parquet

# The last two sort in opposite orders by code point and by UTF-16 code unit.
SUFFIXES = ["", " ", "\t", "a", "A", "a ", "'", "é", "é", "ﬁ", "\U0001f697"]
IDS = [None, *SUFFIXES, "x" * 200]
MODELS = [
    None,
    "",
    "-",
    "-z",
    "ab",
    "a-b",
    "a-b-c",
    "A-b",
    " a-b",
    "a–b",
    "\U0001f697-1",
]
NAMES = [
    None,
    "",
    "  ",
    "Acme  Cars ",
    'Say "hi", \\ Ltd',
    "y" * 2000,
    "y" * 1999 + "z",
    *[f"acme cars{suffix}" for suffix in SUFFIXES],
]

# Synthetic, deliberately malformed CSV lines, mapped to the expected rejection reason.
BAD_LINES = {
    make_csv_line() + ",spare": "fields",
    make_csv_line().replace(",", ";"): "fields",
    make_csv_line(product_name='"Cut of'): "fields",
    make_csv_line(branch_name='"ends in \\"'): "fields",
    make_csv_line(branch_name='in"side'): "fields",
    make_csv_line(branch_name='"doubled""quote"'): "fields",
    make_csv_line(branch_name=' "padded"'): "fields",
    " ": "fields",
    HEADER: "number",
    make_csv_line(revenue="1e3"): "number",
    make_csv_line(revenue="12."): "number",
    make_csv_line(revenue=".5"): "number",
    make_csv_line(revenue='"1,000"'): "number",
    make_csv_line(revenue="\t7"): "number",
    make_csv_line(units_sold=" "): "number",
    make_csv_line(units_sold="٣"): "number",
    make_csv_line(sale_day="256", sale_year="soon"): "number",
    make_csv_line(sale_day="256"): "range",
    make_csv_line(sale_month="-1"): "range",
    make_csv_line(sale_year="32768"): "range",
    make_csv_line(revenue=str(2**63)): "range",
    make_csv_line(units_sold="9" * 50): "range",
}

# CSV lines that look malformed but are valid, mapped to the expected parsed record.
GOOD_LINES = {
    make_csv_line(): make_sale(),
    make_csv_line(dealer_name='"Karma, \\"K\\" \\\\ \\n"'): make_sale(
        dealer_name='Karma, "K" \\ \\n'
    ),
    make_csv_line(dealer_name="back\\\\slash"): make_sale(dealer_name="back\\\\slash"),
    make_csv_line(dealer_name=" carriage\rreturn "): make_sale(
        dealer_name=" carriage\rreturn "
    ),
    make_csv_line(branch_id='""', revenue='""', date_id=""): make_sale(
        branch_id=None, revenue=None, date_id=None
    ),
    make_csv_line(revenue='" +0012.70 "', units_sold="-3.9"): make_sale(
        revenue=12, units_sold=-3
    ),
    make_csv_line(sale_day="255.9", sale_month="-0.5"): make_sale(
        sale_day=255, sale_month=0
    ),
    make_csv_line(revenue=f"{-(2**63)}.9", sale_year="-32768"): make_sale(
        revenue=-(2**63), sale_year=-32768
    ),
    make_csv_line(units_sold="0" * 50 + "7"): make_sale(units_sold=7),
    make_csv_line(branch_id="\U0001f697" * 201): make_sale(
        branch_id="\U0001f697" * 200
    ),
    make_csv_line(branch_name='"' + 'a\\"' * 20_000 + '"'): make_sale(
        branch_name='a"' * 1000
    ),
    ",,,,,,,,,,,": dict.fromkeys(SALES_COLUMNS),
}


def make_labels(*prefixes):
    return [None, "", *[prefix + suffix for prefix in prefixes for suffix in SUFFIXES]]


def make_edge_case_sales(rng, count, date_ids):
    """Generate random sales with some corrections. About a third of the rows duplicate one record."""
    values_by_column = {
        "branch_id": IDS,
        "dealer_id": IDS,
        "model_id": MODELS,
        "revenue": [None, 0, -700, 100, 110, 120, 130, 2**40],
        "units_sold": [None, 0, -1, 1, 1, 2, 3],
        "date_id": date_ids,
        "sale_day": [None, 0, 1, 15, 28, 29, 30, 31, 200],
        "sale_month": [None, 0, 1, 2, 2, 12, 13],
        "sale_year": [
            None,
            -32768,
            0,
            1969,
            1970,
            2022,
            2023,
            2023,
            2024,
            2024,
            2099,
            32767,
        ],
        "branch_name": NAMES,
        "dealer_name": NAMES,
        "product_name": [None, "", "Make", "MAKE", "Été", "été"],
    }
    rows = [
        {column: rng.choice(values) for column, values in values_by_column.items()}
        for _ in range(count)
    ]
    rows += [row | {"revenue": 5} for row in rng.sample(rows, count // 10)]
    rows += [dict.fromkeys(SALES_COLUMNS)] * 2
    return rows + [
        make_sale(branch_id="a", dealer_id="a", model_id="ab", date_id="1a")
    ] * (count // 2)


def make_csv_files():
    reversed_columns = SALES_COLUMNS[::-1]
    records = [*GOOD_LINES, "", *BAD_LINES, make_csv_line()]
    return {
        "plain.csv": [HEADER, *records],
        "windows & reversed.csv": [
            f"{line}\r" for line in [HEADER, *reversed(records)]
        ],
        "one repeat fewer.csv": [HEADER, *records[:-1]],
        "backwards.csv": [
            ",".join(reversed_columns),
            make_csv_line(reversed_columns, date_id="DT002"),
        ],
        "quoted header.csv": [HEADER.replace("revenue", '"revenue"'), make_csv_line()],
        "repeated column.csv": [
            HEADER.replace("revenue", "units_sold"),
            make_csv_line(),
        ],
        "late header.csv": ["", HEADER, make_csv_line()],
        "lost header.csv": [None, make_csv_line()],
        "marked.csv": [f"\ufeff{HEADER}", make_csv_line()],
        "_renamed 100%.csv": [
            HEADER.replace("units_sold", "quantity"),
            make_csv_line(),
        ],
        "no records.csv": [HEADER],
    }


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    sales = make_edge_case_sales(rng, 400, make_labels("1", "2"))
    write_parquet(data_dir / "sales_data.parquet", sales)
    write_parquet(
        data_dir / "water_mark.parquet", [(None,), ("1",), ("1a",)], WATERMARK_SCHEMA
    )

    increments = []
    for batch_no, prefix in ((2, "3"), (7, "4")):
        corrections = [row | {"units_sold": batch_no} for row in sales[:30]]
        rows = (
            make_edge_case_sales(rng, 60, make_labels("2", "3", prefix))
            + corrections
            + sales[30:40]
        )
        increments += [row | {"batch_no": batch_no} for row in rows]
    write_parquet(data_dir / "sales_increments.parquet", increments, DELIVERY_SCHEMA)

    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in make_csv_files().items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    rng.shuffle(lines)
    write_parquet(data_dir / "sales_csv_lines.parquet", lines, CSV_LINES_SCHEMA)

    facts = [dict(row) for row in sales[::2]]
    for dimension in DIMENSIONS:
        natural_keys = sorted({row[dimension.id] for row in sales} - {None})[1:]
        natural_keys += [None, None, "closed", *rng.sample(natural_keys, 3)]
        surrogate_keys = rng.sample(
            [*range(-5, 30), *range(2**33, 2**33 + 600, 20)], len(natural_keys)
        )
        members = [
            {
                dimension.id: natural_key,
                dimension.key: key,
                f"{dimension.name}_name": rng.choice(NAMES),
            }
            for natural_key, key in zip(natural_keys, surrogate_keys, strict=True)
        ]
        stored_schema = StructType(
            [field for field in dimension.schema if field.name != "model_category"]
        )
        write_parquet(
            data_dir / f"stored_dim_{dimension.name}.parquet", members, stored_schema
        )
        for fact in facts:
            matching_keys = [
                key
                for natural_key, key in zip(natural_keys, surrogate_keys)
                if natural_key == fact[dimension.id]
            ]
            fact[dimension.key] = rng.choice(
                matching_keys or [None, 999, max(surrogate_keys) + 1]
            )
    write_parquet(data_dir / "stored_fact_sales.parquet", facts, STORED_FACT_SCHEMA)
