"""Wire events to and from UTF-8 JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.casts import parse_event_time
from logtide.schema import WIRE_FIELDS

# A field of the wrong type, such as a details value that is no object, reads as
# NULL and leaves the others intact.
_DETAILS_SCHEMA = T.MapType(T.StringType(), T.StringType())
_WIRE_SCHEMA = T.StructType([T.StructField(f, _DETAILS_SCHEMA if f == "details" else T.StringType()) for f in WIRE_FIELDS])
_KINDS_SCHEMA = "ARRAY<STRUCT<event_id: VARIANT, timestamp: VARIANT, details: STRING>>"
_OBJECTS_SCHEMA = "ARRAY<STRUCT<details: MAP<STRING, STRING>>>"

# The parser writes numbers anew, 1e3 as 1000.0.  To keep them as sent, each number of a payload becomes a string
# that starts with this character, which Unicode reserves for use inside programs.
_MARK = "\uFDD0"
# A number outside strings that is no key, after anything but numbers.  Anything that is no JSON number stays
# as it is and fails to parse.
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-]|\s*+:))')


def encode_events(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``value``: the UTF-8 JSON bytes of the seven wire fields.

    NULL fields are left out of the object; decoding with the wire schema returns
    the input fields, non-ASCII text, tabs and quotes included.
    """
    payload = F.to_json(F.struct(*[F.col(f) for f in WIRE_FIELDS]))
    return df.withColumn(value_col, F.encode(payload, "UTF-8"))


def payload_text(value: Column) -> Column:
    """Payload bytes as text, NULL when NULL, empty or not valid UTF-8."""
    text = value.cast("string")
    return F.when(value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text), text)


def parse_objects(text: Column, schema: T.DataType | str) -> Column:
    """The JSON objects in the text as an array; one element if the text is exactly one object, NULL if it is no object.

    The parser by itself stops after the first value.  Inside brackets it reads to
    the end, so text after the object makes the array invalid or longer.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, {"allowSingleQuotes": "false"})
    return F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), parsed)


def _as_sent(value: Column) -> Column:
    """A parsed value with its marked numbers, nested ones included, as they stood in the payload."""
    nested = F.regexp_replace(value, f'"{_MARK}([-+.0-9eE]+)"', "$1")
    return F.when(F.contains(value, F.lit(_MARK)), F.regexp_replace(nested, f"^{_MARK}(?=-?[0-9])", "")).otherwise(value)


def decode_events(df: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode payload bytes into the seven wire fields, keeping every row.

    A NULL, empty, non-UTF-8 or non-JSON payload gives seven NULL fields.  Keys
    other than the seven are ignored; missing keys and JSON nulls become NULL.
    ``details`` maps keys to text (numbers as sent, nested values as JSON text) and is
    NULL when missing or not an object, the other fields still decoding.  Of a
    repeated key the last value counts.
    """
    keep = list(df.columns) if keep is None else keep
    # The payload is parsed once into an array column; the fields are read from
    # that column in a second projection (the optimizer keeps the two apart,
    # rather than inlining the parse into every field).
    marked = F.regexp_replace(payload_text(F.col(column)), _NUMBER, f'$1"{_MARK}$2"')
    parsed = df.select(*[F.col(c) for c in keep], parse_objects(marked, T.ArrayType(_WIRE_SCHEMA)).alias("_wire"))

    def field(name: str) -> Column:
        return F.when(F.size("_wire") == 1, F.col("_wire")[0][name])

    return parsed.select(
        *[F.col(c) for c in keep],
        *[_as_sent(field(f)).alias(f) for f in WIRE_FIELDS if f != "details"],
        F.transform_values(field("details"), lambda _, v: _as_sent(v)).alias("details"),
    )


def quarantine_reasons(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``reason``: why a payload cannot become a usable event, or NULL if it can.

    Reasons, first that applies: 'empty' (NULL or no bytes), 'not_json' (not UTF-8
    or not a single JSON object), 'no_event_id' (missing, null or not a string),
    'bad_timestamp' (missing or not a valid event time), 'bad_details' (present and
    neither null nor an object).
    """
    value = F.col(column)
    # Variants tell the kinds of the two fields; details is parsed as text and as an object.
    text = df.select("*", payload_text(value).alias("_text"))
    parsed = text.select("*", parse_objects(F.col("_text"), _KINDS_SCHEMA).alias("_kinds"), parse_objects(F.col("_text"), _OBJECTS_SCHEMA).alias("_objects"))
    first = F.col("_kinds")[0]
    is_text = {f: F.coalesce(F.schema_of_variant(first[f]), F.lit("")) == F.lit("STRING") for f in ("event_id", "timestamp")}
    reason = (F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
              .when(F.coalesce(F.size("_objects"), F.lit(-1)) != 1, F.lit("not_json"))
              .when(~is_text["event_id"], F.lit("no_event_id"))
              .when(~is_text["timestamp"] | parse_event_time(F.try_variant_get(first["timestamp"], "$", "string")).isNull(), F.lit("bad_timestamp"))
              .when(first["details"].isNotNull() & F.col("_objects")[0]["details"].isNull(), F.lit("bad_details")))
    return parsed.select(*df.columns, reason.alias("reason"))


def split_payloads(df: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """(good, bad): messages that can become a usable event, unchanged, and the
    others with their ``reason``."""
    checked = quarantine_reasons(df, column)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad
