"""The retail star: one fact table of order lines and four dimensions.

Tables are bound with declared schemas; nothing is inferred. A `Star` is a
bundle of five DataFrames, so reports can be run on Parquet folders,
catalog tables, JDBC reads or in-memory test frames alike.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT = "market_fact_full"
CUSTOMERS = "cust_dimen"
ORDERS = "orders_dimen"
PRODUCTS = "prod_dimen"
SHIPMENTS = "shipping_dimen"
TABLES = (FACT, CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS)


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
    }[name]


def _schema(ddl: str) -> T.StructType:
    """Parse 'name type, ...' (types: string, bigint, int, date, timestamp, decimal(p,s))."""
    fields = []
    for item in _split_fields(ddl):
        name, kind = item.split(" ", 1)
        fields.append(T.StructField(name, _type(kind.strip()), True))
    return T.StructType(fields)


def _split_fields(ddl: str) -> list[str]:
    items, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "," and depth == 0:
            items.append(current.strip())
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    items.append(current.strip())
    return items


# Declared column names and types of the five tables.
SCHEMAS: dict[str, T.StructType] = {
    FACT: _schema(
        "market_fact_id string, ord_id bigint, prod_id bigint, ship_id bigint, cust_id bigint, "
        "sales decimal(12,2), discount decimal(4,2), order_quantity int, profit decimal(12,2), "
        "shipping_cost decimal(12,2), product_base_margin decimal(4,2), loaded_at timestamp"
    ),
    CUSTOMERS: _schema("cust_id bigint, customer_name string, city string, state string, customer_segment string"),
    ORDERS: _schema("ord_id bigint, order_date date, order_priority string"),
    PRODUCTS: _schema("prod_id bigint, product_category string, product_sub_category string"),
    SHIPMENTS: _schema("ship_id bigint, ship_mode string, ship_date date"),
}

# Key column of each table (its first column), and the fact column referring to it.
KEYS = {FACT: "market_fact_id", CUSTOMERS: "cust_id", ORDERS: "ord_id", PRODUCTS: "prod_id", SHIPMENTS: "ship_id"}


class SchemaError(ValueError):
    """A bound table lacks a declared column or stores it in an incompatible type."""


def _fits(actual: T.DataType, declared: T.DataType) -> bool:
    """True if every value of `actual` can be held by `declared` without loss."""
    if actual == declared:
        return True
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return actual.scale <= declared.scale and (actual.precision - actual.scale) <= (
                declared.precision - declared.scale
            )
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}.get(type(actual))
        return digits is not None and digits <= declared.precision - declared.scale
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, integral) and isinstance(actual, integral):
        return integral.index(type(actual)) <= integral.index(type(declared))
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType, T.DateType))
    return False


def check_schema(name: str, df: DataFrame) -> list[str]:
    """Problems of `df` against the declared schema of table `name` (empty if none)."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in actual:
            problems.append(f"{name}.{field.name}: missing")
        elif not _fits(actual[field.name], field.dataType):
            problems.append(
                f"{name}.{field.name}: {actual[field.name].simpleString()} does not fit "
                f"{field.dataType.simpleString()}"
            )
    return problems


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of table `name` in declared order and types.

    Raises `SchemaError` on a missing or incompatible column; extra columns are
    dropped. Casts are lossless because of that check.
    """
    problems = check_schema(name, df)
    if problems:
        raise SchemaError("; ".join(problems))
    lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select([df[lower[f.name]].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and conform it to its declared schema.

    The Parquet footer supplies the stored types; only the declared columns are
    kept, so later projections still prune columns at the scan.
    """
    return conform(name, spark.read.parquet(path))


class Star:
    """The five tables of the retail star. `bind` gives each table when it is first used, and once."""

    def __init__(self, bind: Callable[[str], DataFrame]):
        self.table = functools.cache(bind)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def shipments(self) -> DataFrame:
        return self.table(SHIPMENTS)

    def with_table(self, name: str, table: DataFrame) -> Star:
        return Star(lambda other: table if other == name else self.table(other))

    def with_fact(self, fact: DataFrame) -> Star:
        return self.with_table(FACT, fact)

    def joined(self, *dims: str, fact: DataFrame | None = None) -> DataFrame:
        """Fact lines inner-joined to exactly the named dimensions.

        A line whose key has no dimension row drops out; a key stored on k
        dimension rows yields k joined rows. Join algorithms are left to the
        optimizer and adaptive execution.
        """
        out = self.fact if fact is None else fact
        for name in dims:
            out = out.join(self.table(name), KEYS[name], "inner")
        return out


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    """Bind a `Star` from DataFrames keyed by table name, checking each schema."""
    return Star({name: conform(name, tables[name]) for name in TABLES}.__getitem__)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@functools.lru_cache(maxsize=1000)
def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema in a table's footers. Reading them takes a Spark job, so a session does it once per table."""
    return spark.read.parquet(path).schema


def load_star(spark: SparkSession, root: str, verify: bool = True) -> Star:
    """Bind the star from `<root>/<table>.parquet` for each of the five tables.

    When a report first uses a table, its stored types are read from the file footers and checked (see
    `check_schema`), then cast losslessly: a missing or incompatible column raises `SchemaError`. A
    session remembers the types of a path, so write tables of another schema to another path. Without
    `verify` the tables are read with their declared schemas as they are, and a missing column is NULL.
    """

    def bind(name: str) -> DataFrame:
        path = table_path(root, name)
        if not verify:
            return spark.read.schema(SCHEMAS[name]).parquet(path)
        return conform(name, spark.read.schema(_stored_schema(spark, path)).parquet(path))

    return Star(bind)
