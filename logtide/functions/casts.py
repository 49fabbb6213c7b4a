"""Lenient casts for text arriving from producers: never raise, NULL on bad input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time forms accepted on the wire: date, space or 'T', time, an optional
# fraction of up to six digits, an optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
                      r"(Z|[+-][0-9]{2}:[0-9]{2})?$")

# A decimal number: sign, digits, optional fraction and exponent, spaces around.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer as text: sign, digits, optionally '.' and more digits, spaces around.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def parse_event_time(text: Column) -> Column:
    """Wire event-time text to a UTC instant; NULL for anything else.

    The pattern fixes the accepted forms; Spark's cast then does the calendar
    check, so impossible dates and times give NULL.  Zoneless text is read as
    UTC whatever the session time zone is: it is given an explicit 'Z' first.
    """
    zoned = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$")
    explicit = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), explicit.try_cast("timestamp"))


def parse_log_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` log time to a UTC instant; impossible dates give NULL."""
    return parse_event_time(text)


def parse_double(text: Column) -> Column:
    """Text to double: a decimal number or 'NaN'; anything else is NULL."""
    t = F.trim(text)
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(text.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_int(text: Column) -> Column:
    """Text to a 32-bit integer by its integer part ('12.7' -> 12, '-3.9' -> -3).

    NULL outside the signed 32-bit range and for other text ('.5', 'n/a', '1e3').
    """
    return F.when(text.rlike(INTEGER_PATTERN),
                  F.regexp_extract(text, INTEGER_PATTERN, 1).try_cast("int"))
