"""Raw log lines to wire events.

A good line reads ``YYYY-MM-DD HH:MM:SS, Severity Source Message``: severity and
source are single words (runs of Unicode letters, digits or underscores), the
message is optional.  A line that does not match from its first character to its
end becomes an ``UNPARSED_LOG`` event stamped with the ingest time.  Parsing keeps
the row count: one event per line, blank and repeated lines included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import strip_ws

_WORD = r"[\p{L}\p{N}_]+"
# Default line pattern: date-time, comma and space, severity word, whitespace,
# source word, then optionally whitespace and the message.
LINE_PATTERN = (r"(?Us)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}), "
                rf"({_WORD})\s+({_WORD})(?:\s+(.*))?$")

PARSED_TYPE = "WINDOWS_LOG"
UNPARSED_TYPE = "UNPARSED_LOG"
PARSED_ID_PREFIX = "winlog_"
UNPARSED_ID_PREFIX = "unparsed_winlog_"


def iso_time(ingest_time: dt.datetime | str | None) -> Column:
    """Ingest time as ISO text without zone (UTC); the current time when None."""
    if ingest_time is None:
        return F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(ingest_time, dt.datetime):
        if ingest_time.tzinfo is not None:
            ingest_time = ingest_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
        ingest_time = ingest_time.isoformat()
    return F.lit(str(ingest_time))


def parse_log_lines(df: DataFrame, line_col: str = "line", ingest_time=None,
                    pattern: str = LINE_PATTERN) -> DataFrame:
    """Split each line into wire-event fields; other input columns are kept.

    Adds ``matched`` (bool), ``event_type``, ``timestamp_text``, ``severity``,
    ``service_name``, ``message`` and ``raw_log`` (the stripped line).
    """
    line = F.col(line_col)
    matched = F.coalesce(line.rlike(pattern), F.lit(False))
    stripped = strip_ws(line)

    def group(i: int) -> Column:
        return F.regexp_extract(line, pattern, i)

    return df.select(
        "*",
        matched.alias("matched"),
        F.when(matched, F.lit(PARSED_TYPE)).otherwise(F.lit(UNPARSED_TYPE)).alias("event_type"),
        F.when(matched, group(1)).otherwise(iso_time(ingest_time)).alias("timestamp_text"),
        F.when(matched, F.upper(group(2))).otherwise(F.lit("UNKNOWN")).alias("severity"),
        F.when(matched, group(3)).otherwise(F.lit("unknown")).alias("service_name"),
        F.when(matched, strip_ws(group(4))).otherwise(stripped).alias("message"),
        stripped.alias("raw_log"),
    )


def unparsed_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that do not match the line format, stripped, for review."""
    return parsed.where(~F.col("matched")).withColumn(line_col, strip_ws(F.col(line_col)))


def assign_event_ids(parsed: DataFrame, path_col: str = "file_path", line_col: str = "line",
                     order_col: str = "line_no", salt_buckets: int = 32) -> DataFrame:
    """Add a stable, unique ``event_id`` per line.

    The token hashes the file path (relative to the input root), the decoded line
    and the occurrence number of that line among identical lines of the same file,
    so reruns and row order do not change the set of ids.

    Occurrences are numbered without sending all copies of one line to one task:
    each copy gets one of ``salt_buckets`` salts from a hash of its position,
    copies are numbered within (file, line, salt), and each salt's offset is the
    count of copies in the lower salts of the same line, from a small per-salt
    count table.  A file whose blank lines are a third of all rows is therefore
    spread over ``salt_buckets`` tasks.  Without positions (``order_col`` NULL),
    copies are numbered in no particular order, which the ids allow.
    """
    keys = [path_col, line_col]
    order = F.coalesce(F.col(order_col), F.monotonically_increasing_id())
    salted = (parsed.withColumn("_ord", order)
              .withColumn("_salt", F.pmod(F.xxhash64("_ord"), F.lit(salt_buckets)).cast("int")))
    local = salted.withColumn("_j", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy("_ord")))
    sizes = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    below = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_salt", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_base"))
    numbered = local.join(offsets, [*keys, "_salt"])
    occurrence = (F.col("_base") + F.col("_j")).cast("string")
    token = F.sha2(F.concat_ws("\u0000", F.col(path_col), F.col(line_col), occurrence), 256)
    prefix = F.when(F.col("matched"), F.lit(PARSED_ID_PREFIX)).otherwise(F.lit(UNPARSED_ID_PREFIX))
    return (numbered.withColumn("event_id", F.concat(prefix, F.substring(token, 1, 32)))
            .select(*parsed.columns, "event_id"))


def to_wire_events(parsed: DataFrame) -> DataFrame:
    """Shape parsed lines as wire events; ``details`` holds the stripped line as raw_log."""
    return parsed.select(
        "*",
        F.col("timestamp_text").alias("timestamp"),
        F.create_map(F.lit("raw_log"), F.col("raw_log")).alias("details"),
    )
