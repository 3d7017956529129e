"""Checkpointed streaming sinks.

Every query owns one checkpoint folder and one output folder.  A changed query
must get a new checkpoint *and* a new output folder: the Parquet sink's commit
log (``_spark_metadata``) would otherwise make it skip batch ids it already
holds.  Readers of a sink folder follow that commit log, so files of a failed
batch are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import config


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
    count_state: bool = True,
    small_rows: bool = False,
) -> StreamingQuery:
    """Append the finalised rows of a streaming frame to a Parquet folder.

    ``available_now`` processes everything present at start in as few
    micro-batches as the source limits allow, then stops; otherwise the query
    runs continuously (with ``processing_time`` as trigger interval if given).
    Without ``count_state`` its progress doesn't report the number of rows in its
    state, which costs a lookup before every write.  With ``small_rows`` Python functions
    take their batches by number of rows alone, since measuring them after every row
    takes longer than copying it.
    """
    if not df.isStreaming:
        raise ValueError("start_parquet_sink needs a streaming DataFrame; write batch frames with landing.append_parquet")
    config.tune(df.sparkSession)
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query keeps the settings that it was started with.
    settings = {} if count_state else {config.STATE_ROW_COUNTS: "false"}
    if small_rows:
        settings[config.PYTHON_BATCH_BYTES] = config.NO_BYTE_LIMIT
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def start_batch_callback(
    df: DataFrame,
    checkpoint: str,
    fn,
    query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` for each micro-batch (checkpointed)."""
    config.tune(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
