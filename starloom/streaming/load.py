"""Streaming load of the entire history warehouse."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.calendar import ensure_calendar
from starloom.plans.corrections import correct
from starloom.plans.dimensions import DIMENSIONS
from starloom.plans.load import LoadOptions, prepare_warehouse
from starloom.plans.snapshots import merge_arrived_states
from starloom.schema import staging
from starloom.schema.source import PAYMENT, RENTAL
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import publish_batches

_STREAMED_TABLES = (*(dimension.snapshots for dimension in DIMENSIONS), RENTAL, PAYMENT)


def start_streaming_load(
    read_stream: Callable[[Table], DataFrame],
    lookups: Source,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update both dimensions, both fact tables and both marts in one release per micro-batch.

    ``read_stream`` opens the streams of inventory snapshots, staff snapshots, rentals and payments.
    Snapshots must arrive in time order but may be split across batches. Rentals and payments may
    arrive in any order: all are retained in staging and produce facts once their rental and
    dimension versions exist. A previously loaded warehouse keeps its calendar and version bounds.
    """
    options = LoadOptions()
    tagged_streams = (
        read_stream(table).withColumn("origin", F.lit(table.name))
        for table in _STREAMED_TABLES
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        prepare_warehouse(draft, options)
        before = draft.as_of_now()
        with materialized(batch_df) as incoming_df:

            def get_table_rows(table: Table) -> DataFrame:
                return table.conform(incoming_df.filter(F.col("origin") == table.name))

            def stage_rows(table: Table, staging_table: Table) -> DataFrame:
                draft.arrange(staging_table)
                return draft.append(staging_table, get_table_rows(table)).select(
                    "rental_id"
                )

            snapshots = [
                (dimension, get_table_rows(dimension.snapshots))
                for dimension in DIMENSIONS
            ]
            jobs = [
                partial(stage_rows, PAYMENT, staging.PAYMENT_BY_RENTAL),
                partial(stage_rows, RENTAL, staging.RENTAL_BY_ID),
                partial(merge_arrived_states, draft, lookups, snapshots),
                partial(ensure_calendar, draft, options.calendar),
            ]
            paid_rental_ids, new_rental_ids, *_ = run_together(draft.spark, jobs)
        correct(draft, before, paid_rental_ids.union(new_rental_ids))

    return publish_batches(combined_df, warehouse, "keep_loaded", load_batch, every)
