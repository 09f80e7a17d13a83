"""Declared schemas of the operational source and the warehouse tables.

Every source read casts to these types, so a source that drifts (an INT key
that became BIGINT, a price stored as double) still yields the same plan.
Warehouse columns are all nullable, as in the warehouse DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Operational source tables.
CUSTOMERS = _schema(
    ("id", T.LongType()), ("name", T.StringType()),
    ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
)
CUSTOMER_ORDERS = _schema(
    ("order_number", T.StringType()), ("customer_id", T.LongType()),
    ("date", T.DateType()), ("created_at", T.TimestampType()),
)
ORDER_LINES = _schema(
    ("order_number", T.StringType()), ("line_number", T.IntegerType()),
    ("product_id", T.LongType()), ("quantity", T.IntegerType()), ("usd_amount", MONEY),
)
INVOICES = _schema(
    ("invoice_number", T.StringType()), ("order_number", T.StringType()),
    ("date", T.DateType()), ("created_at", T.TimestampType()),
)
PAYMENTS = _schema(
    ("payment_number", T.StringType()), ("invoice_number", T.StringType()),
    ("date", T.DateType()), ("created_at", T.TimestampType()),
)
PRODUCTS = _schema(
    ("id", T.LongType()), ("name", T.StringType()),
    ("category", T.StringType()), ("created_at", T.TimestampType()),
)
CUSTOMER_UPDATES = _schema(
    ("change_id", T.LongType()), ("customer_id", T.LongType()), ("op", T.StringType()),
    ("name", T.StringType()), ("changed_at", T.TimestampType()), ("received_at", T.TimestampType()),
)
REVIEW_RECORDS = _schema(
    ("record_id", T.LongType()), ("payload", T.StringType()), ("received_at", T.TimestampType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "customer_orders": CUSTOMER_ORDERS,
    "order_lines": ORDER_LINES,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "products": PRODUCTS,
    "customer_updates": CUSTOMER_UPDATES,
    "review_records": REVIEW_RECORDS,
}

# Warehouse tables.
DIM_CUSTOMER = _schema(("id", T.LongType()), ("name", T.StringType()))
DIM_DATE = _schema(
    ("id", T.IntegerType()), ("date", T.DateType()), ("month", T.IntegerType()),
    ("quarter_of_year", T.IntegerType()), ("year", T.IntegerType()), ("is_weekend", T.BooleanType()),
)
FACT_ORDER = _schema(
    ("order_date_id", T.IntegerType()), ("invoice_date_id", T.IntegerType()),
    ("payment_date_id", T.IntegerType()), ("customer_id", T.LongType()),
    ("order_number", T.StringType()), ("invoice_number", T.StringType()),
    ("payment_number", T.StringType()), ("total_order_quantity", T.IntegerType()),
    ("total_order_usd_amount", TOTAL_MONEY), ("order_to_invoice_lag_days", T.IntegerType()),
    ("invoice_to_payment_lag_days", T.IntegerType()),
)
FACT_COLUMNS = [f.name for f in FACT_ORDER.fields]
DIM_CUSTOMER_HISTORY = _schema(
    ("customer_sk", T.StringType()), ("customer_id", T.LongType()), ("name", T.StringType()),
    ("valid_from", T.TimestampType()), ("valid_to", T.TimestampType()), ("is_current", T.BooleanType()),
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "fact_order_accumulating": FACT_ORDER,
}
