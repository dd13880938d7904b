"""Convert between JSON payloads and typed columns in batch and streaming DataFrames."""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from odoflow import schemas
from odoflow.functions.times import format_utc_timestamp

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# A random field name that producers cannot guess. It never appears in the parsed output.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Accepted timestamp formats, and the range of epoch seconds for the years 1 to 9999.
_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ZONED_TIME_PATTERN = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}\z"
_ZONED_MINUTE_PATTERN = rf"\A{_DATE}T\d\d:\d\d{_ZONE}\z"
_UTC_TIME_PATTERN = rf"\A{_DATE} \d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    With a plain projection, predicate pushdown would copy the expression into every downstream
    filter condition. Using a generator prevents that pushdown.
    """
    return df.select("*", F.inline(F.array(struct)))


def parse_json_objects(
    messages: DataFrame, text: Column, fields: str | None = None
) -> DataFrame:
    """Parse `text` into `_payload`, which is null unless the text is exactly one JSON object.

    `_payload` is a struct of `fields` if given, otherwise a map of strings. Also adds the corrupt
    record column `_misfit`, which is non-null if any part failed to parse.

    `from_json` ignores trailing content after the first complete value. To detect it, the text is
    parsed as the first element of an array and accepted only if the sentinel is the second.
    """
    item_type = (
        f"struct<{fields}, {_SENTINEL}: string>" if fields else "map<string, string>"
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    wrapper_schema = f"{_SENTINEL} array<{item_type}>, _misfit string"
    parsed = _flatten_struct(
        messages, F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    has_sentinel = F.get(_SENTINEL, 1)[_SENTINEL].isNotNull()
    return parsed.withColumn(
        "_payload", F.when(has_sentinel, F.get(_SENTINEL, 0))
    ).drop(_SENTINEL)


def decode(
    messages: DataFrame, schema: StructType, field_names: Collection[str] | None = None
) -> DataFrame:
    """Decode the JSON in `value` into typed columns and add `is_object`. No messages are dropped.

    A value that is not a JSON object yields nulls. A missing or mistyped field is null without
    affecting the others, and duplicate keys use the last value. Integer fields accept in-range
    JSON integers, float fields accept any number, and string fields accept any value as JSON text.
    Timestamps are `yyyy-MM-dd HH:mm:ss[.ffffff]` in UTC, ISO-8601 with a zone, or epoch seconds.

    If `field_names` is given, only those fields are decoded and the parser skips the rest.
    """
    fields = (
        list(schema) if field_names is None else [schema[name] for name in field_names]
    )
    payload_schema = ", ".join(
        f"{field.name}: {'string' if _is_timestamp(field) else field.dataType.simpleString()}"
        for field in fields
    )
    parsed = parse_json_objects(messages, F.col("value").cast("string"), payload_schema)

    # The first pass cannot distinguish numeric timestamps from quoted digits, and a duplicate key
    # keeps its earlier value if the last is mistyped. Reparse only those payloads, as variants.
    is_object = F.col("_payload").isNotNull()
    needs_reparse = F.col("_misfit").isNotNull()
    for field in filter(_is_timestamp, fields):
        needs_reparse |= ~F.col(f"_payload.{field.name}").contains(":")
    variant_schema = ", ".join(f"{field.name} variant" for field in fields)
    variants = F.from_json(F.col("value").cast("string"), variant_schema)
    parsed = parsed.withColumn("_tokens", F.when(is_object & needs_reparse, variants))

    values = [_field_value(field).alias(field.name) for field in fields]
    decoded = _flatten_struct(parsed, F.struct(is_object.alias("is_object"), *values))
    return decoded.drop("_payload", "_misfit", "_tokens")


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _field_value(field: StructField) -> Column:
    value = f"_payload.`{field.name}`"
    token = f"_tokens.`{field.name}`"
    if isinstance(field.dataType, StringType):
        return F.expr(value)

    if _is_timestamp(field):
        return F.expr(f"""CASE
            WHEN {value} RLIKE r'{_ZONED_TIME_PATTERN}' THEN try_cast({value} AS timestamp)
            WHEN {value} RLIKE r'{_UTC_TIME_PATTERN}' THEN try_cast({value} || 'Z' AS timestamp)
            WHEN {value} RLIKE r'{_ZONED_MINUTE_PATTERN}'
                THEN try_cast(left({value}, 16) || ':00' || substr({value}, 17) AS timestamp)
            WHEN schema_of_variant({token}) = 'BIGINT'
                AND try_cast({token} AS bigint) BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
                THEN timestamp_seconds(try_cast({token} AS bigint))
        END""")

    accepted = (
        "BIGINT"
        if isinstance(field.dataType, IntegralType)
        else "BIGINT|DECIMAL|DOUBLE"
    )
    return F.expr(f"""CASE
        WHEN _tokens IS NULL THEN {value}
        WHEN schema_of_variant({token}) RLIKE '^({accepted})'
            THEN try_cast({token} AS {field.dataType.simpleString()})
    END""")


def encode_payload(*fields: Column | str) -> Column:
    """Serialize `fields` as the JSON `value` for the enriched and alert topics.

    Null fields are omitted, and timestamps are ISO-8601 with millisecond precision.
    """
    options = {"timeZone": "UTC", "ignoreNullFields": "true"}
    return F.to_json(F.struct(*fields), options).alias("value")


def build_sensor_payload() -> Column:
    """Serialize a sensor event as a JSON `value` in the format that cars send.

    Nulls are explicit, and timestamps are UTC with microsecond precision and no zone suffix.
    """
    fields = [
        (
            format_utc_timestamp(field.name).alias(field.name)
            if _is_timestamp(field)
            else field.name
        )
        for field in schemas.SENSOR_EVENT
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value")
