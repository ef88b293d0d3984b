"""Declared schemas of the raw shop extracts and readers that enforce them.

Every raw table is read with its declared column list and types, so a job never
depends on how a file happens to be typed. Column names bind by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()), ("email", T.StringType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("phone", T.StringType()), ("address", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("zip_code", T.StringType()),
    ("country", T.StringType()), ("segment", T.StringType()), ("registration_date", T.DateType()),
    ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS),
)
PRODUCTS = _schema(
    ("product_id", T.LongType()), ("sku", T.StringType()), ("name", T.StringType()),
    ("description", T.StringType()), ("category_id", T.IntegerType()), ("category_name", T.StringType()),
    ("price", MONEY), ("cost", MONEY), ("stock_quantity", T.IntegerType()), ("is_active", T.BooleanType()),
    ("created_at", TS), ("updated_at", TS),
)
CATEGORIES = _schema(("id", T.IntegerType()), ("name", T.StringType()), ("margin", T.DecimalType(5, 2)))
ORDER_HEADERS = _schema(
    ("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", TS), ("status", T.StringType()),
    ("subtotal", MONEY), ("shipping", MONEY), ("tax", MONEY), ("total", MONEY),
    ("payment_method", T.StringType()), ("shipping_address", T.StringType()), ("shipping_city", T.StringType()),
    ("shipping_state", T.StringType()), ("shipping_zip", T.StringType()), ("created_at", TS), ("updated_at", TS),
)
ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
    ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount", MONEY), ("line_total", MONEY),
)
CUSTOMER_FEED = T.StructType([T.StructField("extracted_at", TS, True)] + CUSTOMERS.fields)
PRODUCT_FEED = T.StructType([T.StructField("extracted_at", TS, True)] + PRODUCTS.fields)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
}

# The five tables of a load, in load order.
RAW_TABLES = ("customers", "products", "categories", "order_headers", "order_items")

# Key column of each table (its first column); repeated rows of one key are exact copies.
KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "categories": "id",
    "order_headers": "order_id",
    "order_items": "order_item_id",
}

# Length limits in characters for string columns, as declared by the warehouse DDL.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {
        "email": 255, "first_name": 100, "last_name": 100, "phone": 50, "address": 255,
        "city": 100, "state": 10, "zip_code": 20, "country": 50, "segment": 50,
    },
    "products": {"sku": 50, "name": 255, "category_name": 100},
    "categories": {"name": 100},
    "order_headers": {
        "status": 50, "payment_method": 50, "shipping_address": 255, "shipping_city": 100,
        "shipping_state": 10, "shipping_zip": 20,
    },
    "order_items": {},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in have:
            c = F.col(field.name)
            cols.append((c if have[field.name] == field.dataType else c.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract from ``data_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


class Raw:
    """Lazy access to the raw extracts in one folder: ``Raw(spark, dir).order_items``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
