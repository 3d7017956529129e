"""Waiting on groups of streaming queries.

Queries of one job run concurrently.  The job ends when all of them have
finished (run-until-caught-up triggers stop by themselves) or as soon as one
fails: the others are then stopped and the failure is raised, so no failure in
a second or third query goes unnoticed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamFailure(RuntimeError):
    pass


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> list[dict]:
    """Block until every query terminated; stop the rest and raise on a failure.

    Returns the last progress of each query (as dicts), in the given order.
    """
    pending = list(queries)
    progress: dict[str, dict] = {}
    try:
        while pending:
            for q in list(pending):
                finished = q.awaitTermination(timeout_s if timeout_s else 1)
                if finished or not q.isActive:
                    err = q.exception()
                    if err is not None:
                        raise StreamFailure(f"query {q.name or q.id} failed: {err}")
                    progress[q.id] = q.lastProgress or {}
                    pending.remove(q)
    except BaseException:
        for q in pending:
            if q.isActive:
                q.stop()
        raise
    return [progress.get(q.id, {}) for q in queries]


def recent_progress(query: StreamingQuery) -> list[dict]:
    return list(query.recentProgress or [])
