"""Declarations of the ten warehouse tables: columns, types, keys and column rules.

Spark types are what the build produces; SQL types are what a relational target declares.
The declarations drive the integrity checks, the Parquet loader and the JDBC loader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    spark_type: T.DataType
    sql_type: str
    not_null: bool = False
    max_length: int | None = None

    @property
    def is_sql_int(self) -> bool:
        return self.sql_type == "INT"


@dataclass(frozen=True)
class TableSpec:
    name: str
    group: str
    columns: tuple[Column, ...]
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


LONG, INT, DBL, STR = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _sales_quarantine(name: str) -> TableSpec:
    return TableSpec(name, "inconsistencies", (
        Column("id_sales", LONG, "INT", not_null=True),
        Column("id_order", LONG, "INT"),
        Column("id_customer", LONG, "INT"),
        Column("orders_date_id", LONG, "INT"),
        Column("payment_type_id", LONG, "DECIMAL"),
        Column("payment_value", DBL, "DECIMAL"),
        Column("payment_installments", INT, "DECIMAL"),
        Column("price", DBL, "DECIMAL"),
        Column("freight_value", DBL, "DECIMAL"),
        Column("id_product", LONG, "DECIMAL"),
        Column("review_score", INT, "DECIMAL"),
    ))


TABLES: dict[str, TableSpec] = {t.name: t for t in (
    TableSpec("dim_customers", "dimensions", (
        Column("id_customer", LONG, "INT", not_null=True),
        Column("customer_zip_code_prefix", INT, "INT"),
        Column("customer_city", STR, "VARCHAR(50)", max_length=50),
        Column("customer_state", STR, "VARCHAR(50)", max_length=50),
    )),
    TableSpec("dim_order_dates", "dimensions", (
        Column("orders_date_id", LONG, "INT", not_null=True),
        Column("order_purchase_date", T.DateType(), "DATE"),
        Column("order_purchase_day", INT, "INT"),
        Column("order_purchase_month", INT, "INT"),
        Column("order_purchase_year", INT, "INT"),
        Column("order_purchase_timestamp", T.TimestampNTZType(), "TIMESTAMP"),
        Column("order_purchase_time", STR, "TIME"),
    )),
    TableSpec("dim_orders", "dimensions", (
        Column("id_order", LONG, "INT", not_null=True),
        Column("order_status", STR, "VARCHAR(50)", not_null=True, max_length=50),
    )),
    TableSpec("dim_products", "dimensions", (
        Column("id_product", LONG, "INT", not_null=True),
        Column("product_category_name", STR, "VARCHAR(60)", not_null=True, max_length=60),
        Column("product_weight_g", INT, "INT"),
        Column("product_length_cm", INT, "INT"),
        Column("product_height_cm", INT, "INT"),
        Column("product_width_cm", INT, "INT"),
    )),
    TableSpec("dim_order_payments", "dimensions", (
        Column("payment_type_id", LONG, "INT", not_null=True),
        Column("payment_type", STR, "VARCHAR(20)", not_null=True, max_length=20),
    )),
    TableSpec("fct_sales", "fact", (
        Column("id_sales", LONG, "INT", not_null=True),
        Column("id_order", LONG, "INT"),
        Column("id_customer", LONG, "INT"),
        Column("orders_date_id", LONG, "INT"),
        Column("payment_type_id", LONG, "INT"),
        Column("payment_value", DBL, "DECIMAL"),
        Column("payment_installments", INT, "INT"),
        Column("price", DBL, "DECIMAL"),
        Column("freight_value", DBL, "DECIMAL"),
        Column("id_product", LONG, "INT"),
        Column("review_score", INT, "INT"),
    ), foreign_keys={
        "id_order": "dim_orders",
        "id_customer": "dim_customers",
        "orders_date_id": "dim_order_dates",
        "payment_type_id": "dim_order_payments",
        "id_product": "dim_products",
    }),
    TableSpec("dates_without_sales", "inconsistencies", (
        Column("orders_date_id", LONG, "INT", not_null=True),
        Column("order_purchase_date", T.DateType(), "DATE"),
        Column("order_purchase_day", INT, "INT"),
        Column("order_purchase_month", INT, "INT"),
        Column("order_purchase_year", INT, "INT"),
    )),
    _sales_quarantine("sales_without_payment"),
    _sales_quarantine("sales_without_product"),
    TableSpec("products_without_name", "inconsistencies", (
        Column("id_product", LONG, "INT", not_null=True),
        Column("product_category_name", STR, "VARCHAR(60)", max_length=60),
        Column("product_weight_g", DBL, "DECIMAL"),
        Column("product_length_cm", DBL, "DECIMAL"),
        Column("product_height_cm", DBL, "DECIMAL"),
        Column("product_width_cm", DBL, "DECIMAL"),
    )),
)}

# Dimensions first so the fact's references exist when it loads, then the quarantine tables.
LOAD_ORDER = (
    "dim_customers", "dim_order_dates", "dim_orders", "dim_products", "dim_order_payments",
    "fct_sales",
    "dates_without_sales", "sales_without_payment", "sales_without_product",
    "products_without_name",
)

INT_MIN, INT_MAX = -2147483648, 2147483647
