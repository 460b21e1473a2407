"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.batches import apply_once
from starloom.sources.warehouse import Draft, Warehouse


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a draft and publishes it as one release.

    The checkpoint is stored in the warehouse under ``job_name``, so a restarted job resumes from
    it. Spark replays any uncommitted batch; ``apply_once`` skips it if it was already published.
    A streaming aggregation emits only the groups that changed.

    ``every`` is the trigger interval, such as '1 minute'. If set, the query runs until stopped.
    Otherwise, it processes the available data and terminates.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not apply_once(
            warehouse, job_name, batch_id, lambda draft: apply_batch(draft, batch_df)
        ):
            # Consume the skipped batch: a stateful query saves its state only as the batch is read.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{job_name}"
    ).start()
