"""Strict JSON decoding and lossless JSON encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import parse_instant
from tickloom.functions.rules import with_columns_no_pushdown

_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'

# SQL templates that convert a raw JSON value to each column type. Strings arrive prefixed with "_",
# and a number that overflows a double arrives as a quoted "Infinity".
_CONVERSIONS = {
    "STRING": (
        "CASE WHEN startswith({0}, '_') THEN substr({0}, 2) "
        "WHEN {0} RLIKE '^-?[0-9]+$' THEN {0} END"
    ),
    "DOUBLE": "try_cast(btrim({0}, '\"') AS DOUBLE)",
    "BIGINT": "try_cast({0} AS BIGINT)",
}


def encode(*fields: Column | str) -> Column:
    """Encode fields as a JSON object, keeping nulls and writing UTC timestamps with microsecond precision."""
    return F.to_json(F.struct(*fields), _LOSSLESS_WRITE_OPTIONS)


def decode_trusted(payload: Column | str, schema: StructType | str) -> Column:
    """Parse a payload written by ``encode`` into a struct, without validation."""
    return F.from_json(payload, schema, _LOSSLESS_WRITE_OPTIONS)


def decode(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse the declared ``fields`` of each JSON ``payload`` into columns and add a ``malformed`` flag.

    A payload that is not exactly one well-formed object is malformed, and all its fields are null.
    Otherwise, a missing or wrongly typed field is null and does not affect the others. String
    fields also accept integers.
    """
    # Work around two ways in which ``from_json`` is lenient. It cannot distinguish "1.5" from 1.5,
    # so prefix every string, including keys, with "_". It also ignores trailing content, so wrap the
    # payload in an array with a sentinel, which comes second only if the payload is one complete value.
    prefixed = F.regexp_replace("payload", _JSON_STRING_PATTERN, '"_$1')
    wrapped = F.concat(F.lit("["), prefixed, F.lit(',{"marker":true}]'))
    schema = f"ARRAY<STRUCT<marker BOOLEAN, {', '.join(f'_{name} STRING' for name in fields)}>>"
    parsed = with_columns_no_pushdown(
        messages, {"_json": F.from_json(wrapped, schema, _STRICT_READ_OPTIONS)}
    )
    bodies = parsed.withColumn(
        "_body", F.expr("IF(get(_json, 1).marker, get(_json, 0), NULL)")
    )
    typed_cols = {
        name: _extract_field(name, sql_type) for name, sql_type in fields.items()
    }
    decoded = with_columns_no_pushdown(
        bodies, {"malformed": F.isnull("_body"), **typed_cols}
    )
    return decoded.drop("_json", "_body")


def _extract_field(name: str, sql_type: str) -> Column:
    if sql_type == "TIMESTAMP":
        return parse_instant(_extract_field(name, "STRING"))
    return F.expr(_CONVERSIONS[sql_type].format(f"_body._{name}"))
