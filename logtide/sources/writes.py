"""Tables kept as a folder of finished writes.

Several streams and batch jobs add to one tier, and readers must never see half a
write, a retried batch twice, or a partition in the middle of a compaction.  So
each write goes to a data folder of its own and counts only once a small marker
file names it.  A rewrite publishes one list of the folders that hold the table
from then on.  Nothing is overwritten or deleted: folders that a rewrite replaced
stay until the operator removes them (``replaced_folders`` names them).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DATA = "write="
_LIST = "list."


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str] | None:
    fs, p = file_system(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else None


def _put(spark: SparkSession, path: str, text: str) -> None:
    """Make a small file appear whole; an existing one is an error."""
    fs, target = file_system(spark, path)
    draft = file_system(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")[1]
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} exists already: another job rewrote the table in the meantime")


class _State:
    """What the markers of a table say: its data folders, the ids of its writes, its rewrites so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        names = _names(spark, f"{path}/_writes")
        self.managed = names is not None
        lists = sorted(n for n in names or [] if n.startswith(_LIST))
        self.rewrites = len(lists)
        self.rewritten, self.ids = [], set()
        if lists:
            fs, p = file_system(spark, f"{path}/_writes/{lists[-1]}")
            stream = fs.open(p)
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            listed = json.loads(text)
            self.rewritten, self.ids = listed["folders"], set(listed["ids"])
        marks = [n.split("~") for n in names or [] if "~" in n and not n.startswith(".")]
        self.added = [folder for write_id, folder in marks if write_id not in self.ids]
        self.ids |= {write_id for write_id, _ in marks}

    @property
    def folders(self) -> list[str]:
        return self.rewritten + self.added


def _load(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{_DATA}{f}" for f in folders])
    return df.select(*schema.fieldNames())


def _save(df: DataFrame, path: str, partition_by: tuple[str, ...], rows_per_file: int = 0) -> str:
    folder = uuid.uuid4().hex
    (df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by)
     .parquet(f"{path}/{_DATA}{folder}"))
    return folder


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), write_id: str | None = None) -> None:
    """Add the rows as one write.  A ``write_id`` that the table has already adds nothing."""
    spark = df.sparkSession
    state = _State(spark, path)
    if not state.managed and any(not n.startswith(("_", ".", _DATA)) for n in _names(spark, path) or []):
        raise ValueError(f"{path} holds files of another layout; copy them into a new table first")
    if write_id in state.ids:
        return
    folder = _save(df, path, partition_by)
    _put(spark, f"{path}/_writes/{write_id or folder}~{folder}", "")


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the finished writes; a folder without markers is read as plain Parquet."""
    state = _State(spark, path)
    if not state.managed:
        return spark.read.schema(schema).parquet(path)
    return _load(spark, path, schema, state.folders)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_names(spark, path))


def has_appends(spark: SparkSession, path: str) -> bool:
    """Whether writes were added since the table was last rewritten."""
    return bool(_State(spark, path).added)


def rewrite(spark: SparkSession, path: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame],
            partition_by: tuple[str, ...] = (), write_id: str | None = None, rows_per_file: int = 0,
            appended_only: bool = False) -> None:
    """Replace the table's rows by ``change`` of them, in one step for its readers.

    Writes that finish meanwhile stay.  With ``appended_only`` the rows of earlier
    rewrites are left where they are.  Of two rewrites at a time the later one to
    finish fails and changes nothing.
    """
    state = _State(spark, path)
    if write_id in state.ids:
        return
    old, kept = (state.added, state.rewritten) if appended_only else (state.folders, [])
    folder = _save(change(_load(spark, path, schema, old)), path, partition_by, rows_per_file)
    ids = sorted(state.ids | ({write_id} if write_id else set()))
    _put(spark, f"{path}/_writes/{_LIST}{state.rewrites:08d}", json.dumps({"folders": kept + [folder], "ids": ids}))


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Data folders that the table no longer uses.

    They may be removed when no write is running and no query that began before
    the last rewrite still reads them.
    """
    live = set(_State(spark, path).folders)
    return [f"{path}/{n}" for n in _names(spark, path) or [] if n.startswith(_DATA) and n[len(_DATA):] not in live]
