"""Order events that arrive as JSON messages. Payloads are parsed as variants to preserve each value's JSON type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
)

from ordermart.operators.parsing import with_columns_evaluated_once
from ordermart.schema import EVENT_COLUMNS, EVENT_TYPES

# The variant types accepted for each column type. A number is a BIGINT only if it has no decimal point or exponent
# and fits in 64 bits.
_ACCEPTED_TYPES = {
    "bigint": "= 'BIGINT'",
    "double": "LIKE ANY ('DECIMAL%', 'BIGINT', 'DOUBLE')",
    "string": "= 'STRING'",
}


def parse_payload_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, a map of top-level keys to variants, or null unless the payload is exactly one JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in an array with
    # its hash as a sentinel, and accept it only if that hash is parsed as the second element.
    wrapped_payload = expr(
        "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    )
    fields = expr("""IF(try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(payload),
              try_variant_get(_sealed, '$[0]', 'map<string, variant>'), NULL)""")
    return with_columns_evaluated_once(
        with_columns_evaluated_once(messages, _sealed=wrapped_payload), fields=fields
    ).drop("_sealed")


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant value: string, number, boolean, null, object or array."""
    variant_type = lower(substring_index(schema_of_variant(variant), "<", 1))
    return regexp_replace(
        replace(variant_type, lit("void"), lit("null")),
        "bigint|double|decimal.*",
        "number",
    )


def _first_invalid_field(error_conditions: dict[str, str]) -> Column:
    """Return the name of the first field whose SQL error condition is true."""
    return expr(
        " ".join(
            [
                "CASE",
                *(
                    f"WHEN {condition} THEN '{name}'"
                    for name, condition in error_conditions.items()
                ),
                "END",
            ]
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``verdict``, its first invalid field (``bad_field``) and, if valid, the eight event columns.

    The verdict is the first of ``not_object``, ``missing_field`` (absent or null), ``wrong_type`` and ``valid`` that
    applies. Extra fields are allowed, quoted numbers are strings, and dates and timestamps remain unvalidated text.
    ``payload`` is set to null for valid messages to avoid shuffling or caching it.
    """
    type_columns = {
        f"_{name}_kind": expr(f"schema_of_variant(fields['{name}'])")
        for name in EVENT_COLUMNS
    }
    missing_checks = {
        name: f"coalesce(_{name}_kind, 'VOID') = 'VOID'" for name in EVENT_COLUMNS
    }
    type_checks = {
        name: f"NOT _{name}_kind {_ACCEPTED_TYPES[sql_type]}"
        for name, sql_type in EVENT_TYPES.items()
    }
    with_types = with_columns_evaluated_once(
        parse_payload_fields(messages), **type_columns
    )
    validated = with_columns_evaluated_once(
        with_types,
        _missing=_first_invalid_field(missing_checks),
        _mistyped=_first_invalid_field(type_checks),
    ).selectExpr(
        "*",
        """CASE WHEN fields IS NULL THEN 'not_object' WHEN _missing IS NOT NULL THEN 'missing_field'
                WHEN _mistyped IS NOT NULL THEN 'wrong_type' ELSE 'valid' END AS verdict""",
        "IF(fields IS NULL, NULL, coalesce(_missing, _mistyped)) AS bad_field",
    )
    event_exprs = (
        f"IF(verdict = 'valid', try_cast(fields['{name}'] AS {sql_type}), NULL) AS {name}"
        for name, sql_type in EVENT_TYPES.items()
    )
    decoded = validated.selectExpr(
        *messages.columns, "verdict", "bad_field", *event_exprs
    )
    return decoded.withColumn("payload", expr("IF(verdict = 'valid', NULL, payload)"))


def get_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the valid messages as event log deliveries, sequenced in topic order."""
    return validated.where("verdict = 'valid'").selectExpr(
        "message_id AS delivery_seq", *EVENT_COLUMNS
    )


def get_invalid_messages(validated: DataFrame) -> DataFrame:
    """Return the deduplicated invalid messages with their payload and rejection reason."""
    invalid = validated.where("verdict <> 'valid'")
    return invalid.selectExpr(
        "message_id", "received_at", "payload", "verdict", "bad_field"
    ).distinct()
