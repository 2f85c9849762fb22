"""Schemas, keys and column groups for the event log, its inputs and the mart."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The log stores dates and timestamps as the raw delivered strings, even if they cannot be parsed.
EVENT_SCHEMA = _build_schema(
    event_id=LongType(),
    order_id=LongType(),
    customer_id=LongType(),
    status=StringType(),
    amount=DoubleType(),
    business_date=StringType(),
    ingested_at=StringType(),
    source_file=StringType(),
)

TYPED_EVENT_SCHEMA = _build_schema(
    **{field.name: field.dataType for field in EVENT_SCHEMA}
    | {"business_date": DateType(), "ingested_at": TimestampNTZType()}
)

DELIVERY_SCHEMA = StructType([StructField("delivery_seq", LongType()), *EVENT_SCHEMA])

STAGING_LINE_SCHEMA = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    process_date=DateType(),
    csv_text=StringType(),
)

MESSAGE_SCHEMA = _build_schema(
    message_id=LongType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)

RUN_REQUEST_SCHEMA = _build_schema(
    run_id=LongType(),
    triggered_at=TimestampNTZType(),
    run_type=StringType(),
    logical_date=DateType(),
    process_date=StringType(),
    lookback_days=IntegerType(),
)

SUMMARY_SCHEMA = _build_schema(
    business_date=DateType(),
    status=StringType(),
    orders_count=LongType(),
    customers_count=LongType(),
    total_amount=DoubleType(),
    max_ingested_at=TimestampNTZType(),
    processed_for_date=DateType(),
    processed_at=TimestampNTZType(),
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
EVENT_TYPES = {field.name: field.dataType.simpleString() for field in EVENT_SCHEMA}
ID_COLUMNS = ("event_id", "order_id", "customer_id")
TEXT_COLUMNS = ("status", "business_date", "ingested_at", "source_file")

# The grain at which the mart counts orders. An order id that occurs on two business days is counted on both.
ORDER_DAY_KEY = ("order_id", "business_date")
# Sort key for the events of an order-day; the latest event is its current state.
ARRIVAL_ORDER = ("ingested_at", "event_id")
# The order attributes an event carries. Events that match on these columns are resends of each other.
PAYLOAD_COLUMNS = ("customer_id", "status", "amount")
# Sort key for the records of a staged extract.
EXTRACT_ORDER = ("business_date", "order_id", *ARRIVAL_ORDER)

SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.names)
SUMMARY_KEY = ("business_date", "status")
SUMMARY_REQUIRED_COLUMNS = tuple(
    name for name in SUMMARY_COLUMNS if name != "max_ingested_at"
)
RUN_METADATA_COLUMNS = ("processed_for_date", "processed_at")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def extend_schema(schema: StructType | str, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*to_struct_type(schema), *_build_schema(**columns)])
