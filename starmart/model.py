"""Data model for sales records and the star schema built from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from starmart.fields import IntegerField, TextField, schema_from_fields
from starmart.functions.sales import model_category


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of `base` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


# Source table limits: string lengths in code points, and the ranges of its integer types.
ID_LENGTH = 200
NAME_LENGTH = 2000
UNSIGNED_8_BITS = (0, 255)
SIGNED_16_BITS = (-(2**15), 2**15 - 1)
SIGNED_64_BITS = (-(2**63), 2**63 - 1)

SALES_FIELDS = (
    TextField("branch_id", ID_LENGTH),
    TextField("dealer_id", ID_LENGTH),
    TextField("model_id", ID_LENGTH),
    IntegerField("revenue", LongType(), *SIGNED_64_BITS),
    IntegerField("units_sold", LongType(), *SIGNED_64_BITS),
    TextField("date_id", ID_LENGTH),
    IntegerField("sale_day", ShortType(), *UNSIGNED_8_BITS),
    IntegerField("sale_month", ShortType(), *UNSIGNED_8_BITS),
    IntegerField("sale_year", ShortType(), *SIGNED_16_BITS),
    TextField("branch_name", NAME_LENGTH),
    TextField("dealer_name", NAME_LENGTH),
    TextField("product_name", NAME_LENGTH),
)
SALES_SCHEMA = schema_from_fields(SALES_FIELDS)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)
SALE_IDS = ("branch_id", "dealer_id", "model_id", "date_id")
MEASURES = ("revenue", "units_sold")

# A sale's booking label and the extract's watermark column. It sorts as a string and is not a date.
LABEL = "date_id"

WATERMARK_FIELDS = (TextField("last_load", ID_LENGTH),)
WATERMARK_SCHEMA = schema_from_fields(WATERMARK_FIELDS)

DELIVERY_SCHEMA = StructType([StructField("batch_no", IntegerType()), *SALES_SCHEMA])
SILVER_SCHEMA = build_schema(
    SALES_SCHEMA, model_category=StringType(), revenue_per_unit=DoubleType()
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension with a natural key, string attributes and a surrogate key.

    `reported` attributes come from the sales records and take the latest value. `derived`
    attributes are computed from the natural key.
    """

    name: str
    reported: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[str], Column]] = field(
        default_factory=dict, compare=False
    )

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"{self.name}_dim_key"

    @property
    def attributes(self) -> tuple[str, ...]:
        return (*self.reported, *self.derived)

    @property
    def schema(self) -> StructType:
        string_columns = dict.fromkeys((self.id, *self.attributes), StringType())
        return build_schema(**string_columns, **{self.key: LongType()})


MODEL = Dimension("model", derived={"model_category": model_category})
BRANCH = Dimension("branch", reported=("branch_name",))
DEALER = Dimension("dealer", reported=("dealer_name",))
DATE = Dimension("date")
DIMENSIONS = (MODEL, BRANCH, DEALER, DATE)
DIMENSIONS_WITH_NAMES = (BRANCH, DEALER)

FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_COLUMNS = (*MEASURES, "revenue_per_unit", *FACT_KEYS)
# Facts loaded from a numbered batch store its `batch_no`, so an older batch cannot overwrite them.
FACT_SCHEMA = build_schema(
    revenue=LongType(),
    units_sold=LongType(),
    revenue_per_unit=DoubleType(),
    **dict.fromkeys(FACT_KEYS, LongType()),
    batch_no=IntegerType(),
)
