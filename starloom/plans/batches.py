"""Exactly-once processing of numbered batches."""

from collections.abc import Callable

from starloom.errors import PublishConflict
from starloom.sources.warehouse import Draft, Warehouse


def apply_once(
    warehouse: Warehouse,
    job_name: str,
    batch_no: int,
    apply_batch: Callable[[Draft], None],
    max_attempts: int = 3,
) -> bool:
    """Apply and publish a job's batch idempotently; return whether this call applied it.

    Batches must arrive in ascending order. The batch number is published atomically with its
    writes, so a batch replayed after a failure is neither lost nor duplicated. If another job
    publishes concurrently, the batch is retried on top of that job's release.
    """
    draft = warehouse.draft()
    marker_key = f"{job_name}.last_batch"
    if marker_key in draft.marks and batch_no <= draft.marks[marker_key]:
        return False
    apply_batch(draft)
    draft.marks[marker_key] = batch_no
    try:
        draft.publish()
    except PublishConflict:
        if max_attempts == 1:
            raise
        return apply_once(warehouse, job_name, batch_no, apply_batch, max_attempts - 1)
    return True
