"""Schema definitions for the shop's tables: columns, types and constraints.

Parquet does not enforce constraints, so they are declared here and validated by `operators.integrity`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
QUANTITY = DecimalType(10, 3)
TIME = TimestampNTZType()
ID = LongType()
INT = IntegerType()

# Order statuses, in lifecycle order.
PLACED = "order placed"
CONFIRMED = "order confirmed"
IN_TRANSIT = "in transit"
DELIVERED = "delivered"
ORDER_LIFECYCLE = (PLACED, CONFIRMED, IN_TRANSIT, DELIVERED)


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is in code points; `parent` is the table a foreign key references."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. `delimiter` is the field separator in its text files."""

    name: str
    fields: tuple[Field, ...]
    delimiter: str = ","

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The read schema. All columns are nullable, as with any file source."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def archive_name(self) -> str:
        """The name of the archive table that old rows are moved to."""
        return f"archived_{self.name}"

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of `df`, filling missing columns with nulls."""
        input_columns = set(df.columns)
        exprs = [
            col(name) if name in input_columns else lit(None) for name in self.columns
        ]
        return df.select(
            [
                expr.cast(field.type).alias(field.name)
                for expr, field in zip(exprs, self.fields)
            ]
        )


def create_table_names_df(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return one table_name row per table, so that summaries built on it also include empty tables."""
    return spark.range(1, numPartitions=1).select(
        explode(lit([t.name for t in tables])).alias("table_name")
    )


def _text_field(
    name: str, max_length: int | None = None, required: bool = True
) -> Field:
    return Field(name, StringType(), required, max_length)


def _foreign_key(name: str, parent: str, required: bool = True) -> Field:
    return Field(name, ID, required, parent=parent)


def _table_with_id(name: str, *fields: Field) -> Table:
    return Table(name, (Field("id", ID), *fields))


UNIT = _table_with_id(
    "unit", _text_field("unit_name", 64), _text_field("unit_short", 8, required=False)
)
ITEM = _table_with_id(
    "item",
    _text_field("item_name", 255),
    Field("price", MONEY),
    _text_field("item_photo", required=False),
    _text_field("description", required=False),
    _foreign_key("unit_id", "unit"),
)
CITY = _table_with_id(
    "city", _text_field("city_name", 128), _text_field("postal_code", 16)
)
CUSTOMER = _table_with_id(
    "customer",
    _text_field("first_name", 64),
    _text_field("last_name", 64),
    _text_field("user_name", 64),
    _text_field("password", 64),
    Field("time_inserted", TIME),
    _text_field("confirmation_code", 128),
    Field("time_confirmed", TIME, required=False),
    _text_field("contact_email", 128),
    _text_field("contact_phone", 128, required=False),
    _foreign_key("city_id", "city", required=False),
    _text_field("address", 255, required=False),
    _foreign_key("delivery_city_id", "city", required=False),
    _text_field("delivery_address", 255, required=False),
)
EMPLOYEE = _table_with_id(
    "employee",
    _text_field("employee_code", 32),
    _text_field("first_name", 64),
    _text_field("last_name", 64),
)
STATUS_CATALOG = _table_with_id("status_catalog", _text_field("status_name", 128))
PLACED_ORDER = _table_with_id(
    "placed_order",
    _foreign_key("customer_id", "customer"),
    Field("time_placed", TIME),
    _text_field("details", required=False),
    _foreign_key("delivery_city_id", "city"),
    _text_field("delivery_address", 255),
    Field("grade_customer", INT, required=False),
    Field("grade_employee", INT, required=False),
)
# item.price is the unit price; order_item.price is the line total.
ORDER_ITEM = _table_with_id(
    "order_item",
    _foreign_key("placed_order_id", "placed_order"),
    _foreign_key("item_id", "item"),
    Field("quantity", QUANTITY),
    Field("price", MONEY),
)
ORDER_STATUS = _table_with_id(
    "order_status",
    _foreign_key("placed_order_id", "placed_order"),
    _foreign_key("status_catalog_id", "status_catalog"),
    Field("status_time", TIME),
    _text_field("details", required=False),
)
NOTES = _table_with_id(
    "notes",
    _foreign_key("placed_order_id", "placed_order"),
    _foreign_key("employee_id", "employee", required=False),
    _foreign_key("customer_id", "customer", required=False),
    Field("note_time", TIME),
    _text_field("note_text"),
)
DELIVERY = _table_with_id(
    "delivery",
    Field("delivery_time_planned", TIME),
    Field("delivery_time_actual", TIME, required=False),
    _text_field("notes", required=False),
    _foreign_key("placed_order_id", "placed_order"),
    _foreign_key("employee_id", "employee", required=False),
)
BOX = _table_with_id(
    "box",
    _text_field("box_code", 32),
    _foreign_key("delivery_id", "delivery"),
    _foreign_key("employee_id", "employee"),
)
ITEM_IN_BOX = _table_with_id(
    "item_in_box",
    _foreign_key("box_id", "box"),
    _foreign_key("item_id", "item"),
    Field("quantity", QUANTITY),
    Field("is_replacement", BooleanType()),
)
BUSINESS_TABLES = (
    UNIT,
    ITEM,
    CITY,
    CUSTOMER,
    EMPLOYEE,
    STATUS_CATALOG,
    PLACED_ORDER,
    ORDER_ITEM,
    ORDER_STATUS,
    NOTES,
    DELIVERY,
    BOX,
    ITEM_IN_BOX,
)
# These tables are populated manually by warehouse and office staff, and may be missing from an export.
SIDE_TABLES = (NOTES, BOX, ITEM_IN_BOX)

# Pools are keyless seed tables, loaded from delimited files and sampled during data generation.
CITY_POOL = Table(
    "city_aux",
    (
        _text_field("city", 128),
        Field("population", INT, required=False),
        _text_field("zips", 16),
    ),
)
LAST_NAME_POOL = Table(
    "last_name", (_text_field("name", 50), Field("count", INT, required=False))
)
FIRST_NAME_POOL = Table("first_name", (_text_field("name", 50),))
STREET_POOL = Table("street_aux", (_text_field("name", 50),))
PRODUCT_POOL = Table(
    "item_aux",
    (_text_field("name", 255), _text_field("unit", 255), _text_field("metric", 255)),
)
BRAND_POOL = Table("brand_aux", (_text_field("name", 255),), delimiter="~")
PHONE_POOL = Table("phone_number_aux", (_text_field("number", 50),))
POOLS = (
    CITY_POOL,
    LAST_NAME_POOL,
    FIRST_NAME_POOL,
    STREET_POOL,
    PRODUCT_POOL,
    BRAND_POOL,
    PHONE_POOL,
)

# A customer with a lower rate orders more often.
ORDER_RATES = Table(
    "customer_personality",
    (
        Field("id", ID, required=False),
        Field("placed_orders_rate", DoubleType(), required=False),
    ),
)

# Raw lines of the pool files, numbered from 1 within each file.
POOL_LINE = Table(
    "pool_line",
    (_text_field("file_name"), Field("line_no", LongType()), _text_field("line_text")),
)

# Unvalidated incoming order lines with denormalized header fields. Order time, quantity and price are still strings.
ORDER_INTAKE = Table(
    "order_intake",
    (
        Field("line_id", ID),
        _text_field("order_ref"),
        Field("received_at", TIME),
        _foreign_key("customer_id", "customer"),
        _text_field("time_placed"),
        _foreign_key("delivery_city_id", "city"),
        _text_field("delivery_address"),
        _foreign_key("item_id", "item"),
        _text_field("quantity"),
        _text_field("price"),
    ),
)

TABLES = {
    table.name: table
    for table in (*BUSINESS_TABLES, *POOLS, ORDER_RATES, POOL_LINE, ORDER_INTAKE)
}


def get_foreign_keys_to(parent: Table) -> list[tuple[Table, Field]]:
    """Return a (table, field) pair for each foreign key in the business tables that references `parent`."""
    return [
        (table, field)
        for table in BUSINESS_TABLES
        for field in table.foreign_keys
        if field.parent == parent.name
    ]
