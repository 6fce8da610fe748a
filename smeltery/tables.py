"""Definitions of the four source tables: schemas, keys, parent tables and quarantine rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.casts import as_number

ColumnTypes = Mapping[str, str]
"""Maps column names to Spark SQL types, in column order."""

Versions = Mapping[str, str]
"""Maps each batch of a table to a version token that changes whenever the batch's content changes."""

FACT_TABLE = "fact_sales"
EXTRA_COLUMN = "extra"


def ddl(column_types: ColumnTypes) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True)
class Table:
    """A source table definition. Tables are compared by name only, regardless of schema.

    Attributes:
        name: The table's folder name in every layer.
        types: The source schema. The first column is the business key.
        parent: The table that each row must reference, through a foreign key named after the parent's key.
        quarantine_rules: Maps each quarantine reason to a function that builds its row predicate for this table.
        date_columns: String columns that should start with a ``yyyy-MM-dd`` date.
        carries_extras: Whether values of undeclared columns are preserved in the ``extra`` map column.
    """

    name: str
    types: ColumnTypes = field(compare=False)
    parent: Table | None = field(default=None, compare=False)
    quarantine_rules: Mapping[str, Callable[[Table], Column]] = field(
        default_factory=dict, compare=False
    )
    date_columns: tuple[str, ...] = field(default=(), compare=False)
    carries_extras: bool = field(default=False, compare=False)

    @property
    def columns(self) -> list[str]:
        """The source column names."""
        return list(self.types)

    @property
    def key(self) -> str:
        """The business key column. Raw data may contain null or duplicate keys."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The non-key source columns."""
        return self.columns[1:]

    @property
    def text_columns(self) -> list[str]:
        """The source columns of type string."""
        return self.columns_of("string")

    @property
    def delivered_types(self) -> ColumnTypes:
        """The schema of typed raw input, including each row's batch folder and file name."""
        return {**self.types, "batch": "string", "file_name": "string"}

    @property
    def stamped_types(self) -> ColumnTypes:
        """The bronze and silver schema, in which the file timestamp replaces the file name."""
        extra_types = (
            {EXTRA_COLUMN: "map<string,string>"} if self.carries_extras else {}
        )
        return {**self.types, **extra_types, "timestamp": "string", "batch": "string"}

    def number(self, column: str) -> Column:
        """Return a column as a numeric expression, even if it is declared as a string."""
        return as_number(F.col(column), self.types[column])

    def columns_of(self, sql_type: str) -> list[str]:
        """Return the source columns of the given SQL type."""
        return [
            name
            for name, declared_type in self.types.items()
            if declared_type == sql_type
        ]


Frames = Mapping[Table, DataFrame]
"""One DataFrame per table, all at the same processing stage."""

CUSTOMERS = Table(
    "raw_customers",
    {
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "address": "string",
        "city": "string",
        "state": "string",
    },
)

ORDERS = Table(
    "raw_orders",
    {
        "order_id": "bigint",
        "order_date": "string",
        "customer_id": "bigint",
        "total_amount": "decimal(18,2)",
        "order_status": "string",
    },
    parent=CUSTOMERS,
    date_columns=("order_date",),
)

ITEMS = Table(
    "raw_order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(18,2)",
    },
    parent=ORDERS,
    quarantine_rules={"negative_quantity": lambda table: table.number("quantity") < 0},
)

PRODUCTS = Table(
    "raw_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "price": "decimal(18,2)",
    },
)

TABLES = (CUSTOMERS, ORDERS, ITEMS, PRODUCTS)
TABLE_NAMES = tuple(table.name for table in TABLES)


def declare_tables(
    schema_overrides: Mapping[str, ColumnTypes], keep_extras: bool = False
) -> tuple[Table, ...]:
    """Return the four tables with columns retyped or added by ``schema_overrides``, keyed by table name."""
    resolved: dict[Table, Table] = {}
    for table in TABLES:
        types = {**table.types, **schema_overrides.get(table.name, {})}
        resolved[table] = replace(
            table,
            types=types,
            parent=resolved.get(table.parent),
            carries_extras=keep_extras,
        )
    return tuple(resolved.values())
