"""The raw warehouse tables and their declared schemas.

Raw tables are what the load step leaves: export column names in PascalCase,
dates and flags as text, money and quantities as doubles, plus the load stamp
``loaded_at``.  Reading always applies the declared schema, so a renamed or
missing column fails at planning time instead of producing NULLs downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.session import join_path

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names of a sale-line export, in file order.
SALE_LINE_COLUMNS = [
    "TransactionID", "OrderDate", "ProductID", "CustomerID", "StoreID",
    "Quantity", "UnitPrice", "DiscountPct", "ReturnDate", "ReturnFlag", "ShipCost",
]

SALE_LINE_SCHEMA = _schema(
    ("TransactionID", _S), ("OrderDate", _S), ("ProductID", _S), ("CustomerID", _S),
    ("StoreID", _S), ("Quantity", _D), ("UnitPrice", _D), ("DiscountPct", _D),
    ("ReturnDate", _S), ("ReturnFlag", _S), ("ShipCost", _D),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "sales_txn": T.StructType(SALE_LINE_SCHEMA.fields + [T.StructField("loaded_at", _TS, True)]),
    "customer_master": _schema(
        ("CustomerID", _S), ("FirstName", _S), ("LastName", _S), ("Email", _S),
        ("Segment", _S), ("LoyaltyTier", _S), ("Country", _S), ("Region", _S),
        ("JoinDate", _S), ("Channel", _S), ("loaded_at", _TS),
    ),
    "product_catalog": _schema(
        ("ProductID", _S), ("ProductName", _S), ("Category", _S), ("SubCategory", _S),
        ("Brand", _S), ("CostPrice", _D), ("UnitPrice", _D), ("Tier", _S), ("loaded_at", _TS),
    ),
    "store_master": _schema(
        ("StoreID", _S), ("StoreName", _S), ("StoreType", _S), ("Country", _S),
        ("City", _S), ("Region", _S), ("OpenDate", _S), ("SquareFootage", _D),
        ("StoreManager", _S), ("loaded_at", _TS),
    ),
    "city_remap": _schema(("placeholder", _S), ("city", _S)),
    "return_notes": _schema(("ReturnNoteID", T.LongType()), ("TransactionID", _S), ("Reason", _S), ("loaded_at", _TS)),
    "revenue_budget": _schema(
        ("BudgetLineID", T.LongType()), ("BudgetMonth", _S), ("Region", _S), ("Category", _S), ("BudgetRevenue", _D), ("loaded_at", _TS),
    ),
}

# The four tables the load step replaces; the others are read as they are.
RAW_TABLES = ["sales_txn", "customer_master", "product_catalog", "store_master"]

# The key column of each raw table (its first column).
RAW_KEYS = {
    "sales_txn": "TransactionID",
    "customer_master": "CustomerID",
    "product_catalog": "ProductID",
    "store_master": "StoreID",
}


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing declared columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_registered(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read catalog table ``table`` as raw table ``name`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.table(table)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing declared columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy access to the raw tables of one folder (``tables.sales_txn`` ...).

    With ``catalog_schema`` set, tables are read from the catalog as
    ``<schema>.<name>`` instead (city_remap still comes from the folder).
    """

    def __init__(self, spark: SparkSession, folder: str, catalog_schema: str | None = None):
        self.spark = spark
        self.folder = folder
        self.catalog_schema = catalog_schema
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self.catalog_schema and name in RAW_TABLES:
                self._cache[name] = read_registered(self.spark, f"{self.catalog_schema}.{name}", name)
            else:
                self._cache[name] = read_raw(self.spark, self.folder, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
