"""Running and supervising streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error.

    Unlike awaiting the queries in turn, a failure of any query is seen at once.
    Terminations of other queries in the session are cleared first, so an old
    failure elsewhere is not mistaken for one of these.
    """
    pending = {q.id: q for q in queries}
    spark.streams.resetTerminated()

    def stop_all() -> None:
        for q in pending.values():
            if q.isActive:
                q.stop()

    while pending:
        for qid, q in list(pending.items()):
            if q.isActive:
                continue
            del pending[qid]
            error = q.exception()
            if error is not None:
                stop_all()
                raise error
        if not pending:
            return
        try:
            spark.streams.awaitAnyTermination()
        except Exception:
            # A failed query of ours is handled at the top of the next pass;
            # a failure of some other query in the session is not ours to raise.
            pass
        spark.streams.resetTerminated()


def available_now() -> dict:
    """Trigger that processes everything available, in bounded batches, then stops."""
    return {"availableNow": True}
