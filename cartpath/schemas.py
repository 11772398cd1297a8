"""Schemas for the shop's tables. Timestamps are timezone-naive and amounts are decimals."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)


def _table(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


EVENT_FACT = _table(
    event_id=TEXT,
    user_id=TEXT,
    session_id=TEXT,
    event_timestamp=TIMESTAMP,
    event_type=TEXT,
    cart_value_inr=AMOUNT,
)

# Partition column of the stored event fact, containing each event's month.
STORED_MONTH = "stored_month"

# Maximum length, in characters, of each string column in the event fact.
EVENT_TEXT_LIMITS = {"event_id": 64, "user_id": 64, "session_id": 64, "event_type": 32}

EVENT_DELIVERIES = _table(*EVENT_FACT, device=TEXT, received_at=TIMESTAMP)

ORDERS = _table(
    order_id=TEXT,
    user_id=TEXT,
    order_timestamp=TIMESTAMP,
    transaction_amount_inr=AMOUNT,
)

STORE_ORDERS = _table(*ORDERS, category=TEXT, city=TEXT)

RAW_ORDERS = _table(order_id=TEXT, customer_id=TEXT, order_purchase_timestamp=TIMESTAMP)

RAW_PAYMENTS = _table(order_id=TEXT, payment_value=AMOUNT)

RAW_CUSTOMERS = _table(customer_id=TEXT, customer_unique_id=TEXT)

PAYMENT_DELIVERIES = _table(
    *RAW_PAYMENTS,
    payment_sequential=IntegerType(),
    payment_type=TEXT,
    received_at=TIMESTAMP
)

SESSION_SUMMARIES = _table(
    session_id=TEXT,
    user_id=TEXT,
    base_ts=TIMESTAMP,
    cart_value=AMOUNT,
    reach_stage=IntegerType(),
    non_linear=BooleanType(),
)

SHOP_TABLES = {
    "user_events": EVENT_DELIVERIES,
    "raw_orders": _table(*RAW_ORDERS, order_status=TEXT),
    "raw_payments": PAYMENT_DELIVERIES,
    "raw_customers": _table(*RAW_CUSTOMERS, customer_city=TEXT, customer_state=TEXT),
    "store_orders": STORE_ORDERS,
    "unpaid_sessions": _table(*SESSION_SUMMARIES, gap_minutes=ArrayType(IntegerType())),
    "event_csv_lines": _table(line_id=LongType(), file_name=TEXT, line=TEXT),
    "order_csv_files": _table(file_id=LongType(), file_name=TEXT, content=TEXT),
    "fx_rates": _table(rate_date=DateType(), inr_per_brl=DecimalType(8, 4)),
}
