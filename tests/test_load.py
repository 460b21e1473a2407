"""End-to-end load tests against a scenario with hand-computed expected results."""

from datetime import date

import pytest

from starloom.errors import ConstraintViolation
from starloom.functions.times import BEGINNING_OF_TIME, END_OF_TIME
from starloom.operators.calendar import Calendar
from starloom.operators.joins import IntervalBounds
from starloom.plans import marts
from starloom.plans.dimensions import STAFF_DIMENSION
from starloom.plans.load import Load, LoadOptions, LoadMode, run_load
from starloom.plans.replay import backfill_dimensions, replay_loads
from starloom.schema import core, report, staging
from starloom.schema.source import INVENTORY, PAYMENT
from starloom.sources.base import PatchedSource
from starloom.sources.parquet import ParquetSource
from starloom.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.scenario import CHANGE_TIME, RUN_TIMES, august, write_scenario

VALIDITY_COLUMNS = ("effective_date_from", "effective_date_to", "is_active")
UPSERT = LoadOptions(LoadMode.UPSERT)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    source_dirs = [
        write_scenario(tmp_path_factory.mktemp("source"), run_index)
        for run_index in range(3)
    ]
    return [ParquetSource(spark, source_dir) for source_dir in source_dirs]


@pytest.fixture(scope="module")
def load_all(spark, sources, tmp_path_factory):
    def run_all_loads(options):
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        runs = zip(sources, RUN_TIMES, strict=True)
        return [
            run_load(source, warehouse, run_time, options) for source, run_time in runs
        ]

    return run_all_loads


@pytest.fixture(scope="module")
def history(load_all):
    return load_all(LoadOptions(LoadMode.HISTORY))


@pytest.fixture(scope="module")
def upsert(load_all):
    return load_all(UPSERT)


def values(release, table, column):
    return [value for (value,) in collect_sorted_rows(release.read(table), column)]


class TestHistoryMode:
    def test_each_load_extracts_only_changed_rows(self, history):
        inventory_ids = [
            values(release, staging.INVENTORY, "inventory_id") for release in history
        ]
        staff_ids = [values(release, staging.STAFF, "staff_id") for release in history]
        assert inventory_ids == [[1, 2, 3, 4], [1, 2, 3, 5, 6], [2, 4]]
        assert staff_ids == [[1, 2], [1], [2]]

    def test_inventory_scd2_versions(self, history):
        assert collect_sorted_rows(
            history[2].read(core.DIM_INVENTORY),
            "inventory_id",
            *VALIDITY_COLUMNS,
            "title",
        ) == [
            (1, BEGINNING_OF_TIME, CHANGE_TIME, False, "Alpha"),
            (1, CHANGE_TIME, END_OF_TIME, True, "Beta"),
            (2, BEGINNING_OF_TIME, august(6), False, "Beta"),
            (2, august(15), END_OF_TIME, True, "Beta"),
            (3, BEGINNING_OF_TIME, august(7), False, "Alpha"),
            (3, august(7), END_OF_TIME, True, "Alpha"),
            (4, BEGINNING_OF_TIME, august(16), False, "Alpha"),
            (5, BEGINNING_OF_TIME, END_OF_TIME, True, "Alpha"),
            (6, BEGINNING_OF_TIME, august(9), True, "Alpha"),
        ]

    def test_staff_scd2_versions(self, history):
        assert collect_sorted_rows(
            history[2].read(core.DIM_STAFF), "staff_id", *VALIDITY_COLUMNS, "city_name"
        ) == [
            (1, BEGINNING_OF_TIME, CHANGE_TIME, False, "Tver"),
            (1, CHANGE_TIME, END_OF_TIME, True, "Omsk"),
            (2, BEGINNING_OF_TIME, august(18), False, "Omsk"),
        ]

    def test_surrogate_keys_are_stable_across_loads(self, history):
        key_columns = ("inventory_pk", "inventory_id", "version_no")
        keys = [
            set(collect_sorted_rows(release.read(core.DIM_INVENTORY), *key_columns))
            for release in history
        ]
        assert keys[0] < keys[1] < keys[2]

    def test_payment_on_inventory_and_staff_version_boundary_fans_out_to_four_rows(
        self, history
    ):
        assert values(history[2], core.FACT_PAYMENT, "payment_id") == [
            1,
            2,
            3,
            3,
            3,
            3,
            4,
            6,
        ]

    def test_rental_facts_aggregate_all_payments(self, history):
        facts_df = history[2].read(core.FACT_RENTAL)
        assert collect_sorted_rows(
            facts_df, "rental_id", "cnt", "amount", "return_date_fk"
        ) == [
            (1, 2, 3, 20220804),
            *[(2, 1, 4, None)] * 4,
            (3, 1, 8, 20220804),
            (5, 2, 96, None),
            (6, 1, None, None),
        ]

    def test_marts(self, history):
        assert collect_sorted_rows(history[2].read(report.SALES_FILM)) == [
            ("Alpha", 41),
            ("Beta", 18),
        ]
        assert collect_sorted_rows(history[2].read(report.SALES_DATE)) == [
            (f"{day} Августа 2022", amount, 20220800 + day)
            for day, amount in [(2, 1), (3, 8), (5, 16), (6, 2), (8, 32)]
        ]

    def test_options_prevent_fan_out_redundant_versions_and_missing_dates(
        self, load_all
    ):
        options = LoadOptions(
            bounds=IntervalBounds.HALF_OPEN,
            skip_unchanged=True,
            calendar=Calendar(date(2022, 8, 3), date(2022, 8, 4), "en"),
            extend_calendar=True,
        )
        release = load_all(options)[2]
        assert values(release, core.FACT_PAYMENT, "payment_id") == [1, 2, 3, 4, 6, 7]
        assert values(release, core.DIM_INVENTORY, "inventory_id") == [
            1,
            1,
            2,
            2,
            3,
            4,
            5,
            6,
        ]
        assert values(release, core.DIM_STAFF, "staff_id") == [1, 1, 2]
        assert ("31 December 2022", 64, 20221231) in collect_sorted_rows(
            release.read(report.SALES_DATE)
        )


class TestUpsertMode:
    def test_inventory_rows_are_upserted_and_deleted(self, upsert):
        inventory_dfs = [release.read(core.DIM_INVENTORY) for release in upsert]
        assert [
            dict(collect_sorted_rows(df, "inventory_id", "film_id"))
            for df in inventory_dfs
        ] == [
            {1: 1, 2: 2, 3: 3, 4: 1},
            {1: 2, 3: 3, 4: 1, 5: 1},
            {1: 2, 2: 2, 3: 3, 4: 1, 5: 1},
        ]

    def test_update_overwrites_existing_values_with_nulls(self, upsert):
        first_item_dfs = [
            release.read(core.DIM_INVENTORY).filter("inventory_id = 1")
            for release in upsert[:2]
        ]
        assert [
            collect_sorted_rows(df, "length", "rating") for df in first_item_dfs
        ] == [[(90, "G")], [(None, None)]]

    def test_update_keeps_surrogate_key_and_reinsert_gets_new_key(self, upsert):
        first_keys, second_keys, third_keys = (
            dict(
                collect_sorted_rows(
                    release.read(core.DIM_INVENTORY), "inventory_id", "inventory_pk"
                )
            )
            for release in upsert
        )
        assert first_keys[1] == second_keys[1] == third_keys[1]
        assert third_keys[2] not in {*first_keys.values(), *second_keys.values()}

    def test_sales_are_restated_by_every_load(self, upsert):
        assert [
            collect_sorted_rows(release.read(report.SALES_FILM)) for release in upsert
        ] == [
            [("Alpha", 39), ("Beta", 24)],
            [("Alpha", 32), ("Beta", 7)],
            [("Alpha", 32), ("Beta", 31)],
        ]

    def test_deleted_staff_are_retained_and_only_inventory_has_watermark(self, upsert):
        assert values(upsert[2], core.DIM_STAFF, "staff_id") == [1, 2]
        load_log = collect_sorted_rows(upsert[2].read(staging.LOAD_LOG))
        assert load_log == [("staging.inventory", run_time) for run_time in RUN_TIMES]

    def test_rejects_load_mode_change(self, spark, upsert, sources):
        with pytest.raises(ValueError, match="upsert mode"):
            run_load(sources[2], Warehouse(spark, upsert[2].root), august(30))


class TestFailures:
    def test_retry_after_failure_matches_clean_run(
        self, warehouse, sources, history, monkeypatch
    ):
        def raise_error(*_):
            raise RuntimeError("made-up failure")

        initial_release = run_load(sources[0], warehouse, RUN_TIMES[0])
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made-up"
        ):
            patch.setattr(marts, "sales_by_film", raise_error)
            run_load(sources[1], warehouse, RUN_TIMES[1])
        reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
        assert reopened_warehouse.latest() == initial_release

        retry_release = run_load(sources[1], reopened_warehouse, RUN_TIMES[1])
        for table in (
            staging.LOAD_LOG,
            core.DIM_INVENTORY,
            core.DIM_STAFF,
            *report.MARTS,
        ):
            assert collect_sorted_rows(
                retry_release.read(table)
            ) == collect_sorted_rows(history[1].read(table))

    def test_rejects_delta_with_duplicate_key(self, spark, upsert, sources):
        warehouse = Warehouse(spark, upsert[2].root)
        duplicate_keys_df = spark.sql(
            "SELECT explode(array(7, 7, 8)) AS inventory_id, 1 AS film_id, 1 AS store_id, "
            "TIMESTAMP_NTZ '2022-08-25' AS last_update, NULL AS deleted"
        )
        invalid_source = PatchedSource(sources[2], {INVENTORY.name: duplicate_keys_df})
        with pytest.raises(
            ConstraintViolation, match="staging.inventory.inventory_id"
        ) as exc_info:
            run_load(invalid_source, warehouse, august(30), UPSERT)
        assert collect_sorted_rows(
            exc_info.value.violations, "key_value", "row_count"
        ) == [(7, 2)]
        assert warehouse.latest() == upsert[2]

    def test_rejects_null_in_required_column(self, warehouse, sources):
        payments_df = sources[0].read(PAYMENT).replace(2, None, "staff_id")
        with pytest.raises(ConstraintViolation) as exc_info:
            run_load(
                PatchedSource(sources[0], {PAYMENT.name: payments_df}),
                warehouse,
                RUN_TIMES[0],
            )
        violations = collect_sorted_rows(exc_info.value.violations)
        assert violations == [("not_null", "staging.payment", "staff_id", None, 4)]
        assert warehouse.latest().number == 0

    def test_rejects_dimension_fan_out_from_duplicate_lookup_rows(
        self, spark, warehouse, tmp_path
    ):
        source_dir = write_scenario(
            tmp_path / "source", 0, film=[{"film_id": 2}, {"film_id": 2}]
        )
        with pytest.raises(
            ConstraintViolation, match="core.dim_inventory.inventory_id"
        ):
            run_load(ParquetSource(spark, source_dir), warehouse, RUN_TIMES[0], UPSERT)

    def test_rejects_orphaned_foreign_keys(self, spark, history):
        load = Load(Warehouse(spark, history[2].root), august(30), LoadOptions())
        table = core.as_type2(core.DIM_STAFF)
        load.draft.replace(table, load.draft.read(table).filter("staff_id = 1"))
        with pytest.raises(ConstraintViolation) as exc_info:
            load.check_foreign_keys()
        assert collect_sorted_rows(
            exc_info.value.violations, "table_name", "column_name", "row_count"
        ) == [
            ("core.fact_payment", "staff_fk", 3),
            ("core.fact_rental", "staff_fk", 3),
        ]


class TestCatchingUp:
    @pytest.mark.parametrize("mode", list(LoadMode))
    def test_load_after_backfill_matches_incremental_loads(
        self, request, warehouse, sources, mode
    ):
        backfill_dimensions(sources[2], warehouse, None, LoadOptions(mode))
        backfilled_release = run_load(
            sources[2], warehouse, RUN_TIMES[2], LoadOptions(mode)
        )
        incremental_release = request.getfixturevalue(mode.value)[2]
        for table in (
            staging.INVENTORY,
            core.DIM_INVENTORY,
            core.DIM_STAFF,
            *report.MARTS,
        ):
            actual_df, expected_df = (
                release.read(table).drop("inventory_pk", "staff_pk")
                for release in (backfilled_release, incremental_release)
            )
            assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    @pytest.mark.parametrize("mode", list(LoadMode))
    def test_reconciliation_detects_changes_without_timestamp_update(
        self, spark, warehouse, tmp_path, mode
    ):
        def load_inventory(run_index, film_by_inventory_id):
            rows = [
                {"inventory_id": key, "film_id": film_id}
                for key, film_id in film_by_inventory_id.items()
            ]
            source = ParquetSource(
                spark, write_scenario(tmp_path / f"{run_index}", 0, inventory=rows)
            )
            release = run_load(
                source,
                warehouse,
                RUN_TIMES[run_index],
                LoadOptions(mode, reconcile=True),
            )
            return release.read(core.DIM_INVENTORY)

        load_inventory(0, {1: 1, 2: 1, 3: 1})
        inventory_df = load_inventory(1, {1: 1, 2: 2, 4: 1})
        assert warehouse.read(staging.INVENTORY).isEmpty()
        if mode is LoadMode.UPSERT:
            dimension_rows = collect_sorted_rows(
                inventory_df, "inventory_id", "film_id", "inserted_load"
            )
            assert dimension_rows == [(1, 1, 1), (2, 2, 1), (4, 1, 2)]
        else:
            assert collect_sorted_rows(
                inventory_df, "inventory_id", "film_id", *VALIDITY_COLUMNS
            ) == [
                (1, 1, BEGINNING_OF_TIME, END_OF_TIME, True),
                (2, 1, BEGINNING_OF_TIME, RUN_TIMES[1], False),
                (2, 2, RUN_TIMES[1], END_OF_TIME, True),
                (3, 1, BEGINNING_OF_TIME, RUN_TIMES[1], False),
                (4, 1, BEGINNING_OF_TIME, END_OF_TIME, True),
            ]

    def test_backfill_rejects_already_loaded_warehouse(self, spark, history, sources):
        with pytest.raises(ValueError, match="already has dimensions"):
            backfill_dimensions(
                sources[2], Warehouse(spark, history[2].root), None, LoadOptions()
            )

    def test_replay_skips_dimension_without_snapshot(self, spark, warehouse, tmp_path):
        source = ParquetSource(
            spark, write_scenario(tmp_path / "source", 1, staff_snapshot=[])
        )
        replay_loads(source, warehouse, LoadOptions())
        release = warehouse.latest()
        assert collect_sorted_rows(release.read(staging.LOAD_LOG)) == [
            ("staging.inventory", RUN_TIMES[0])
        ]
        assert release.read(STAFF_DIMENSION.table).isEmpty()
        assert release.read(core.FACT_PAYMENT).isEmpty()
