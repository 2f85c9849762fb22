"""Parse the event log's date and time strings into dates and UTC timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from ordermart.functions.temporal import parse_day, parse_instant, utc_instant
from ordermart.schema import EVENT_TYPES

_CONVERSIONS = {
    ("business_date", "string"): parse_day,
    ("ingested_at", "string"): parse_instant,
    ("ingested_at", "timestamp"): utc_instant,
}


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline through a
    generator, so a single-row generator is used as an optimisation barrier.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def parse_events(events: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse ``business_date`` as a date and ``ingested_at`` as a UTC timestamp; malformed strings become null.

    Missing or already parsed columns are skipped. With ``keep_text``, the raw values are kept alongside the parsed
    ones for use by ``restore_raw_text``.
    """
    dtypes = events.dtypes
    parsed = {
        name: _CONVERSIONS[name, dtype](name)
        for name, dtype in dtypes
        if (name, dtype) in _CONVERSIONS
    }
    if not parsed:
        return events
    columns = [
        f"_typed_{name} AS {name}" if name in parsed else f"`{name}`"
        for name, _ in dtypes
    ]
    raw_columns = [f"{name} AS {name}_text" for name in parsed if keep_text]
    parsed_df = with_columns_evaluated_once(
        events, **{f"_typed_{name}": expr for name, expr in parsed.items()}
    )
    return parsed_df.selectExpr(*columns, *raw_columns)


def parse_valid_events(events: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse events and keep those with both a valid business date and a valid ingestion timestamp."""
    return parse_events(events, keep_text).where(
        "business_date IS NOT NULL AND ingested_at IS NOT NULL"
    )


def parse_events_with_valid_date(events: DataFrame) -> DataFrame:
    """Parse events and keep those with a valid business date; ``ingested_at`` may be null."""
    return parse_events(events).where("business_date IS NOT NULL")


def parse_events_with_valid_timestamp(events: DataFrame) -> DataFrame:
    """Parse events and keep those with a valid ingestion timestamp; ``business_date`` may be null."""
    return parse_events(events).where("ingested_at IS NOT NULL")


def restore_raw_text(events: DataFrame) -> DataFrame:
    """Undo ``parse_events(..., keep_text=True)`` by replacing the parsed values with the raw strings."""
    columns = events.columns
    raw_columns = {
        name: f"{name}_text"
        for name in ("business_date", "ingested_at")
        if f"{name}_text" in columns
    }
    output_columns = [name for name in columns if name not in raw_columns.values()]
    return events.selectExpr(
        *(f"`{raw_columns.get(name, name)}` AS `{name}`" for name in output_columns)
    )


def cast_to_log_schema(events: DataFrame) -> DataFrame:
    """Select the eight event columns in log schema order, casting narrower or parsed types to the log's types."""
    if ("ingested_at", "timestamp") in events.dtypes:
        events = events.withColumn("ingested_at", utc_instant("ingested_at"))
    return events.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in EVENT_TYPES.items()
        )
    )
