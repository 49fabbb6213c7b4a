"""Folders of service log files as rows of lines."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.text import decode_utf8_lenient

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
# A line feed, a carriage return followed by a line feed, or a lone carriage return.
LINE_BREAK = r"\r\n|\r|\n"

# Files up to this size are read by one task each; larger ones by several.
WHOLE_FILE_BYTES = 64 << 20

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path).rstrip("/")


def _below(folder: str, path: Column) -> Column:
    """The part of a file's path below ``folder``, starting with '/'."""
    return F.substring(F.regexp_replace(path, _SCHEME, ""), len(_strip_scheme(folder)) + 1, 1 << 30)


def _pieces(content: Column) -> Column:
    """The lines of a stretch of text; a final terminator leaves one empty piece after it, which is no line."""
    parts = F.split(decode_utf8_lenient(content), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def read_log_lines(spark: SparkSession, folder: str, files: list[str] | None = None, glob: str | None = None,
                   whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """One row per line of every file under ``folder``: file_path, line_no, line.

    A leading byte-order mark stays as U+FEFF, undecodable bytes are dropped and nothing else changes: no trimming,
    blank and repeated lines kept.  ``file_path`` is the path below ``folder``, starting with '/'; ``line_no`` counts
    from 1.  ``files`` names the files to read instead of all.

    Files over ``whole_file_bytes`` are read in splits by several tasks; their lines are numbered by the line counts
    of the splits before.  Only a single line has to fit in a task's memory.
    """
    def load(reader: DataFrameReader) -> DataFrame:
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.load(files) if files is not None else reader.option("recursiveFileLookup", "true").load(folder)

    whole = load(spark.read.format("binaryFile")).where(F.col("length") <= whole_file_bytes)
    lines = whole.select(_below(folder, F.col("path")).alias("file_path"), F.posexplode(_pieces(F.col("content"))).alias("line_no", "line"))

    # Rows end at line feeds only, so that their lengths add up to the file's.  What is missing then is the
    # byte-order mark, which the text source leaves out.
    rows = (load(spark.read.format("text").option("lineSep", "\n"))
            .select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                    F.col("_metadata.file_block_start").alias("split"))
            .where(F.col("size") > whole_file_bytes)
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("lines", F.when(F.length("value") == 0, F.array(F.lit(""))).otherwise(_pieces(F.col("value")))))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("path", "split", "size").agg(F.sum(F.size("lines")).alias("n"), F.sum(F.length("value") + 1).alias("bytes"))
              .select("path", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                      (F.col("size") - F.sum("bytes").over(Window.partitionBy("path")) >= 2).alias("marked")))
    in_split = Window.partitionBy("path", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (rows.withColumn("above", F.coalesce(F.sum(F.size("lines")).over(in_split), F.lit(0)))
                .join(splits, ["path", "split"])
                .select("path", "marked", (F.col("before") + F.col("above")).alias("first"), F.posexplode("lines").alias("at", "line")))
    number = F.col("first") + F.col("at")
    split_lines = numbered.select(_below(folder, F.col("path")).alias("file_path"), number.alias("line_no"),
                                  F.when(F.col("marked") & (number == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))
    return lines.unionByName(split_lines).withColumn("line_no", (F.col("line_no") + 1).cast("long"))


def follow_log_files(spark: SparkSession, folder: str, each: Callable[[DataFrame, int], None], checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int = 1000):
    """Start a query that calls ``each(lines, batch_id)`` with the lines of new files as they land under ``folder``.

    The lines are those of ``read_log_lines``.  The checkpoint records the files of each batch; a batch cut off by a
    crash comes again with the same files and number.
    """
    def read(names: DataFrame, batch_id: int) -> None:
        # At most max_files_per_trigger names; the contents are read by the tasks.
        files = [r.path for r in names.select("path").collect()]
        if files:
            each(read_log_lines(names.sparkSession, folder, files), batch_id)

    names = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder).select("path"))
    writer = names.writeStream.foreachBatch(read).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def decode_log_table(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Collected log lines (file_path, line_no, value bytes) with the decoded ``line``."""
    return df.withColumn("line", decode_utf8_lenient(F.col(value_col)))
