"""Tests for jobs that update stored tables incrementally instead of rebuilding them."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from threading import Event

import pytest

from starloom.errors import InvalidLoad
from starloom.functions.times import split_into_periods
from starloom.operators.joins import IntervalBounds
from starloom.plans import facts
from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    DIMENSIONS,
    merge_type1,
    merge_type2,
    refresh_dimension,
)
from starloom.plans.load import LoadOptions, run_incremental_load, run_load
from starloom.plans.marts import build_mart
from starloom.plans.rental_status import upsert_rental_status
from starloom.plans.replay import build_scd1_rows
from starloom.plans.staging import restage, stage_changes, stage_whole
from starloom.plans.steps import run_step
from starloom.plans.takings import merge_takings
from starloom.plans.trade import Transactions
from starloom.queries.common import CALENDAR, RUN_TIME, backfill
from starloom.queries.previews import copies_after_upserts
from starloom.schema import audit, core, report, staging
from starloom.schema.source import INVENTORY, PAYMENT, RENTAL
from starloom.schema.table import RANGE_BITS
from starloom.sources.base import PatchedSource
from starloom.sources.literals import create_empty_df
from starloom.sources.parquet import ParquetSource
from tests.support.compare import collect_sorted_rows
from tests.support.scenario import RUN_TIMES, write_scenario
from tests.support.tables import write_source

JAN, FEB, MAR, APR = (datetime(2022, month, 1) for month in (1, 2, 3, 4))
RANGE_SIZE = 1 << RANGE_BITS
PERIODS = split_into_periods(MAR, APR)


def make_payment(rental_id, amount, last_update, paid=JAN):
    return {
        "rental_id": rental_id,
        "amount": Decimal(amount),
        "payment_date": paid,
        "last_update": last_update,
    }


def test_restaging_adds_no_duplicates_and_logs_empty_delta(spark, warehouse, small_dir):
    source = ParquetSource(spark, small_dir)
    row_counts = []
    for run_time in (RUN_TIME, datetime(2023, 1, 4)):
        with warehouse.publishing() as draft:
            stage_whole(draft, source, [staging.PAYMENT])
            stage_changes(draft, source, [staging.STAFF], run_time)
        tables = (staging.PAYMENT, staging.STAFF, staging.LOAD_LOG)
        row_counts.append([warehouse.read(table).count() for table in tables])
    payment_count, staff_count = row_counts[0][:2]
    assert payment_count and staff_count
    assert row_counts == [[payment_count, staff_count, 1], [payment_count, 0, 2]]


@pytest.mark.parametrize("merge", [merge_type1, merge_type2])
def test_empty_delta_does_not_rewrite_dimension_files(
    spark, warehouse, small_dir, merge
):
    files = []
    for run_time in (RUN_TIME, datetime(2023, 1, 4)):
        refresh_dimension(
            ParquetSource(spark, small_dir),
            warehouse,
            run_time,
            INVENTORY_DIMENSION,
            merge,
        )
        files.append(sorted(warehouse.read(INVENTORY_DIMENSION.table).inputFiles()))
    assert files[0] == files[1] != []


@pytest.mark.parametrize("merge", [merge_type1, merge_type2])
def test_single_row_delta_rewrites_only_current_rows_in_its_key_range(
    spark, warehouse, tmp_path, merge
):
    ids, last_update_by_id, files = [1, 2, RANGE_SIZE, 2 * RANGE_SIZE], {}, []
    for month, updated_ids in [(JAN, ids), (FEB, ids), (MAR, [RANGE_SIZE])]:
        last_update_by_id |= dict.fromkeys(updated_ids, month)
        inventory_rows = [
            {"inventory_id": key, "last_update": timestamp}
            for key, timestamp in last_update_by_id.items()
        ]
        source_dir = write_source(
            tmp_path / f"{month:%b}", inventory=inventory_rows, film=[{}]
        )
        run_time = month.replace(day=2)
        refresh_dimension(
            ParquetSource(spark, source_dir),
            warehouse,
            run_time,
            INVENTORY_DIMENSION,
            merge,
        )
        files.append(set(warehouse.read(INVENTORY_DIMENSION.table).inputFiles()))
    assert collect_sorted_rows(
        spark.read.parquet(*files[1] - files[2]), "inventory_id"
    ) == [(RANGE_SIZE,)]
    assert warehouse.read(INVENTORY_DIMENSION.table).count() == (
        4 if merge is merge_type1 else 9
    )


def test_upsert_preserves_existing_surrogate_keys_and_assigns_unused_ones(
    spark, medium_dir
):
    dimension_df = build_scd1_rows(
        PatchedSource(
            ParquetSource(spark, medium_dir), empty_inventory_override(spark)
        ),
        INVENTORY_DIMENSION,
    )
    before = set(collect_sorted_rows(dimension_df, "inventory_pk", "inventory_id"))
    after = collect_sorted_rows(
        copies_after_upserts(spark, medium_dir), "inventory_pk", "inventory_id"
    )
    assert before < set(after)
    assert min(set(after) - before)[0] > max(before)[0]
    assert len(dict(after)) == len(after)


def empty_inventory_override(spark):
    return {INVENTORY.name: create_empty_df(spark, INVENTORY.columns)}


def test_extends_calendar_for_events_staged_after_dimension_merge(
    spark, warehouse, tmp_path, monkeypatch
):
    merge_done = Event()

    def merge_and_signal(*args, **kwargs):
        merge_type2(*args, **kwargs)
        merge_done.set()

    def restage_after_merge(*args):
        assert merge_done.wait(120)
        return restage(*args)

    monkeypatch.setattr("starloom.plans.dimensions.merge_type2", merge_and_signal)
    monkeypatch.setattr("starloom.plans.load.restage", restage_after_merge)
    source = ParquetSource(spark, write_scenario(tmp_path / "source", 0))
    options = LoadOptions(extend_calendar=True)
    release = run_incremental_load(source, warehouse, RUN_TIMES[0], options)
    assert (20221231, 64) in collect_sorted_rows(
        release.read(report.SALES_DATE), "date_sort", "amount"
    )


def assert_matches_full_rebuild(release, source):
    star_schema = facts.StarSchema.of(release)
    transactions = Transactions.read(source)
    for table in core.FACTS:
        stored_rows = collect_sorted_rows(release.read(table))
        assert Counter(row[1:] for row in stored_rows) == Counter(
            collect_sorted_rows(facts.fact_rows(table, transactions, star_schema))
        )
        assert len({row[0] for row in stored_rows}) == len(stored_rows)
    for table in report.MARTS:
        rebuilt_df = build_mart(table, release.read(core.FACT_PAYMENT), star_schema)
        assert collect_sorted_rows(release.read(table)) == collect_sorted_rows(
            rebuilt_df
        )


@pytest.mark.parametrize(
    ("bounds", "first_load", "small_batch"),
    [
        (IntervalBounds.CLOSED, run_incremental_load, 10**6),
        (IntervalBounds.HALF_OPEN, run_load, 0),
    ],
    ids=["closed", "half-open after a whole load, with too many rentals to broadcast"],
)
def test_incremental_facts_and_marts_match_full_rebuild_and_preserve_keys(
    cluster_like, awkward_dir, monkeypatch, bounds, first_load, small_batch
):
    monkeypatch.setattr("starloom.operators.reach._SMALL_BATCH_ROWS", small_batch)
    loaded = backfill(
        cluster_like, awkward_dir, LoadOptions(bounds=bounds), run_time=None
    )
    first_release = first_load(
        loaded.source, loaded.warehouse, RUN_TIME, skipped=DIMENSIONS
    )
    second_release = run_incremental_load(loaded.source, loaded.warehouse, RUN_TIME)

    assert facts.StarSchema.of(second_release).bounds is bounds
    assert_matches_full_rebuild(second_release, loaded.source)
    changes_df = second_release.read(audit.PAYMENT_FACT_CHANGES).selectExpr(
        "rows_after > rows_before"
    )
    assert set(collect_sorted_rows(changes_df)) == {(True,), (False,)}
    for table in core.FACTS:
        before, after = collect_sorted_rows(
            first_release.read(table)
        ), collect_sorted_rows(second_release.read(table))
        values_after = {row[1:] for row in after}
        assert {row for row in before if row[1:] in values_after} <= set(after)


def test_incremental_load_applies_changes_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path
):
    def load(run_number, rentals, payments, options=None):
        dimension_sources = dict.fromkeys(
            ["film", "inventory", "staff", "store", "address", "city"], [{}]
        )
        source_dir = write_source(
            tmp_path / f"{run_number}",
            rental=rentals,
            payment=payments,
            **dimension_sources,
        )
        source = ParquetSource(spark, source_dir)
        return source, run_incremental_load(
            source, warehouse, datetime(2023, 1, run_number), options
        )

    rentals = [
        {"rental_id": i * RANGE_SIZE, "rental_date": day}
        for i, day in enumerate([JAN, FEB, MAR])
    ]
    jan_payment = make_payment(0, 1, JAN)
    feb_payment = make_payment(RANGE_SIZE, 2, FEB, FEB)
    mar_payment = make_payment(0, 4, MAR, MAR)
    _, first_release = load(
        1, rentals, [jan_payment, feb_payment, feb_payment, mar_payment]
    )

    # Record a return, delete one of two duplicate payments, delete the only payment for a date,
    # and insert a new payment.
    rentals[2] |= {"return_date": APR}
    payments = [jan_payment, feb_payment, make_payment(2 * RANGE_SIZE, 8, APR, APR)]
    source, second_release = load(2, rentals, payments)
    assert_matches_full_rebuild(second_release, source)
    assert collect_sorted_rows(second_release.read(report.SALES_DATE), "amount") == [
        (1,),
        (2,),
        (8,),
    ]
    files = [
        release.read(core.FACT_PAYMENT, [202201]).inputFiles()
        for release in (first_release, second_release)
    ]
    assert files[0] == files[1] != []

    _, third_release = load(3, rentals, payments)
    unchanged_tables = (staging.PAYMENT, staging.RENTAL, *core.FACTS, *report.MARTS)
    assert [third_release.folders(table) for table in unchanged_tables] == list(
        map(second_release.folders, unchanged_tables)
    )
    with pytest.raises(InvalidLoad, match="closed bounds"):
        load(4, rentals, payments, LoadOptions(bounds=IntervalBounds.HALF_OPEN))

    run_step("clear_facts", source, warehouse, datetime(2023, 1, 5))
    assert_matches_full_rebuild(load(6, rentals, payments)[1], source)


def test_late_arriving_payment_updates_its_daily_total_exactly_once(
    spark, warehouse, tmp_path
):
    rows = [
        make_payment(1, 1, JAN),
        make_payment(1, 2, FEB, paid=FEB),
        make_payment(1, 4, MAR),
    ]
    payments_df = ParquetSource(
        spark, write_source(tmp_path / "source", payment=rows)
    ).read(PAYMENT)
    first_df, second_df = (
        payments_df.filter(period.contains("last_update")) for period in PERIODS[:2]
    )
    batches = [(first_df, 1), (second_df, 2), (second_df, 2), (first_df, 1)]
    merge_results = [
        merge_takings(warehouse, batch_df, batch_id, CALENDAR)
        for batch_df, batch_id in batches
    ]
    assert merge_results == [True, True, False, False]
    daily_revenue = collect_sorted_rows(warehouse.read(report.DAILY_TAKINGS))
    assert daily_revenue == [(20220101, 5, 2, 1, 2), (20220201, 2, 1, 1, 1)]


def test_upserts_rental_status_as_events_arrive(spark, warehouse, tmp_path):
    rentals = [
        {"rental_id": 1, "rental_date": JAN},
        {"rental_id": 2, "rental_date": FEB, "return_date": MAR},
        {"rental_id": 3, "rental_date": APR, "return_date": JAN},
    ]
    payments = [
        make_payment(2, 1, FEB),
        make_payment(2, 2, APR),
        make_payment(3, 4, JAN),
        make_payment(9, 8, JAN),
    ]
    source_dir = write_source(tmp_path / "source", rental=rentals, payment=payments)
    source = ParquetSource(spark, source_dir)
    table = core.FACT_RENTAL_STATUS

    def load(batch_id):
        source_dfs = source.read(RENTAL), source.read(PAYMENT)
        upsert_rental_status(warehouse, *source_dfs, PERIODS[batch_id - 1], batch_id)
        return collect_sorted_rows(warehouse.read(table).drop("rental_month"))

    unpaid_row = (1, None, 0, None, 1, 1)
    assert load(1) == [unpaid_row, (2, None, 1, 1, 1, 1)]
    january_files = warehouse.latest().read(table, [202201]).inputFiles()
    assert load(2) == [unpaid_row, (2, MAR, 1, 1, 1, 2)]
    assert (
        load(3)
        == load(3)
        == load(2)
        == [unpaid_row, (2, MAR, 2, 3, 1, 3), (3, JAN, 1, 4, 3, 3)]
    )
    assert warehouse.latest().read(table, [202201]).inputFiles() == january_files
    assert collect_sorted_rows(warehouse.read(staging.EARLY_PAYMENT_TOTALS)) == [
        (9, 1, 8)
    ]
