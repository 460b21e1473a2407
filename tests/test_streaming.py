"""Tests for streaming jobs with out-of-order batches and injected failures."""

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate, count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starloom.plans.dimensions import INVENTORY_DIMENSION, DIMENSIONS
from starloom.queries.common import CALENDAR, HISTORY, backfill
from starloom.queries.statements import render_statement
from starloom.schema import core, report, staging
from starloom.schema.source import (
    FILM,
    INVENTORY,
    INVENTORY_EDIT,
    INVENTORY_SNAPSHOT,
    PAYMENT,
    RENTAL,
)
from starloom.schema.table import RANGE_BITS
from starloom.sources.parquet import ParquetSource
from starloom.sources.warehouse import Draft, Release
from starloom.streaming import inventory, payments
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import as_arrow

NUM_BATCHES = 4
RANGE_SIZE = 1 << RANGE_BITS


class LandingZone:
    """A landing directory that receives rows from a full source dataset in batches."""

    def __init__(self, spark, source_dir: str, landing_dir: Path):
        self.whole = ParquetSource(spark, source_dir)
        self._landed = ParquetSource(spark, str(landing_dir))
        self._file_numbers = count()

    def rows(self, table) -> list[dict]:
        return pq.read_table(f"{self.whole.folder}/{table.name}.parquet").to_pylist()

    def pieces(self, table) -> list[list[dict]]:
        rows = self.rows(table)
        random.Random(0).shuffle(rows)
        return [rows[start::NUM_BATCHES] for start in range(NUM_BATCHES)]

    def halved_states(self, table) -> list[list[dict]]:
        """Return chronological batches with a batch boundary in the middle of each snapshot."""
        rows = sorted(self.rows(table), key=lambda row: row["snapshot_ts"])
        sizes = Counter(row["snapshot_ts"] for row in rows).values()
        midpoints = [
            end - size // 2 for end, size in zip(accumulate(sizes), sizes, strict=True)
        ]
        return [rows[start:end] for start, end in pairwise([0, *midpoints, len(rows)])]

    def deliver(self, table, rows: list[dict]) -> None:
        table_dir = Path(self._landed.folder) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{next(self._file_numbers)}.parquet"
        pq.write_table(as_arrow(table, rows), table_dir / f"_{file_name}")
        (table_dir / f"_{file_name}").rename(table_dir / file_name)

    def stream(self, table):
        return self._landed.read_stream(table, files_per_batch=1)

    def check(self, result_df, query_name: str) -> None:
        assert_matches_sql(result_df, self.whole.folder, render_statement(query_name))


@pytest.fixture
def landing(spark, awkward_dir, tmp_path):
    return LandingZone(spark, awkward_dir, tmp_path / "landing")


@pytest.fixture
def feed(landing, monkeypatch):
    """Run a job after each batch lands, injecting one failure before and one after publishing."""
    original_publish = Draft.publish

    def fail_before_publish(_):
        raise RuntimeError("made-up crash")

    def fail_after_publish(draft):
        original_publish(draft)
        raise RuntimeError("made-up crash")

    def run_batches(start_query, *table_batches):
        failures = {1: fail_before_publish, 2: fail_after_publish}
        for step in range(max(len(batches) for _, batches in table_batches)):
            for table, batches in table_batches:
                landing.deliver(table, batches[step] if step < len(batches) else [])
            if step in failures:
                with monkeypatch.context() as patch:
                    patch.setattr(Draft, "publish", failures[step])
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        start_query().awaitTermination()
            start_query().awaitTermination()

    return run_batches


def test_payments_are_staged_exactly_once(landing, feed, warehouse):
    feed(
        lambda: payments.stage_deduplicated_payments(
            landing.stream(PAYMENT), warehouse
        ),
        (PAYMENT, [*landing.pieces(PAYMENT), [], landing.rows(PAYMENT)]),
    )
    landing.check(warehouse.read(staging.PAYMENT), "stream_stage_payment")


def test_daily_revenue_includes_all_late_payments(landing, feed, warehouse):
    feed(
        lambda: payments.update_daily_revenue(
            landing.stream(PAYMENT), CALENDAR, warehouse
        ),
        (PAYMENT, landing.pieces(PAYMENT)),
    )
    landing.check(warehouse.read(report.LIVE_TAKINGS), "stream_sales_by_date")


def test_joins_payments_to_rentals_and_buffers_only_unmatched(landing, feed, warehouse):
    def start_query():
        payment_stream = landing.stream(PAYMENT)
        rental_stream = landing.stream(RENTAL)
        return payments.match_with_rentals(payment_stream, rental_stream, warehouse)

    feed(
        start_query,
        (PAYMENT, landing.pieces(PAYMENT)),
        (RENTAL, landing.pieces(RENTAL)),
    )
    landing.check(warehouse.read(core.RENTAL_PAYMENT), "stream_rental_payments")
    unmatched_df = landing.whole.read(PAYMENT).join(
        landing.whole.read(RENTAL), "rental_id", "left_anti"
    )
    buffered_df = warehouse.read(staging.EARLY_PAYMENTS)
    assert collect_sorted_rows(buffered_df, "payment_id") == collect_sorted_rows(
        unmatched_df, "payment_id"
    )


def test_late_snapshot_rows_are_accepted_until_newer_snapshot_is_merged(
    landing, warehouse
):
    def ingest_batch(*id_month_pairs):
        film_id = landing.rows(FILM)[0]["film_id"]
        rows = [
            {"inventory_id": i, "snapshot_ts": datetime(2022, m, 1)}
            for i, m in id_month_pairs
        ]
        landing.deliver(
            INVENTORY_SNAPSHOT, [{**row, "film_id": film_id} for row in rows]
        )
        snapshot_stream = landing.stream(INVENTORY_SNAPSHOT)
        inventory.merge_snapshots(
            snapshot_stream, landing.whole, warehouse, INVENTORY_DIMENSION
        ).awaitTermination()

    ingest_batch((1, 8))
    ingest_batch((2, 8), (1, 9))
    with pytest.raises(StreamingQueryException, match="after a later state"):
        ingest_batch((3, 8))
    assert collect_sorted_rows(
        warehouse.read(INVENTORY_DIMENSION.table), "inventory_id"
    ) == [(1,), (2,)]


def test_batch_reads_only_partitions_containing_its_ids(
    landing, warehouse, monkeypatch
):
    def ingest_batch(*payment_ids):
        landing.deliver(PAYMENT, [{"payment_id": key} for key in payment_ids])
        payments.stage_deduplicated_payments(
            landing.stream(PAYMENT), warehouse
        ).awaitTermination()

    def read_and_record_partitions(*args):
        df = original_read(*args)
        scanned_partitions.extend(Path(file).parent.name for file in df.inputFiles())
        return df

    ingest_batch(1, RANGE_SIZE, 2 * RANGE_SIZE, 3 * RANGE_SIZE)
    original_read = Release.read
    scanned_partitions = []
    with monkeypatch.context() as patch:
        patch.setattr(Release, "read", read_and_record_partitions)
        ingest_batch(1, 3 * RANGE_SIZE + 1)
    assert sorted(scanned_partitions) == ["part=0", "part=3"]
    assert warehouse.read(staging.PAYMENT).count() == 5


def test_polling_job_picks_up_new_files_while_running(landing, warehouse):
    first_batch, *remaining_batches = landing.pieces(PAYMENT)
    landing.deliver(PAYMENT, first_batch)
    query = payments.stage_deduplicated_payments(
        landing.stream(PAYMENT), warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for batch in remaining_batches:
            landing.deliver(PAYMENT, batch)
        # The first call may return after a poll that started before the files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    landing.check(warehouse.read(staging.PAYMENT), "stream_stage_payment")
