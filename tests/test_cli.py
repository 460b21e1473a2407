"""Tests for the command-line interface."""

import re

import pytest

from starloom.cli import EXIT_REJECTED, main
from starloom.schema import report, staging
from tests.support.compare import collect_sorted_rows
from tests.support.scenario import august, write_scenario


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, expected_exit_code=0):
        assert main([str(arg) for arg in args]) == expected_exit_code
        return capsys.readouterr()

    return invoke_cli


def test_backfills_warehouse_from_snapshots_and_reports_status(
    run, warehouse, tmp_path
):
    source_dir = write_scenario(tmp_path / "source", run=2)
    assert run("status", warehouse.root).out == "release 0\n"
    run(
        "load",
        source_dir,
        warehouse.root,
        "--backfill",
        "--bounds=half_open",
        "--run-time=2022-08-20",
    )
    assert collect_sorted_rows(warehouse.read(report.SALES_FILM)) == [
        ("Alpha", 33),
        ("Beta", 14),
    ]
    assert max(collect_sorted_rows(warehouse.read(staging.LOAD_LOG), "update_dt")) == (
        august(20),
    )
    assert re.search(
        r"core\.fact_payment *\|5 *\|47\.00", run("status", warehouse.root).out
    )
    assert "core.dim_staff" in run("unused", warehouse.root, "--keep=1").out


def test_adding_calendar_days_recovers_missing_facts(run, warehouse, tmp_path):
    source_dir = write_scenario(tmp_path / "source", run=0)
    run("load", source_dir, warehouse.root, "--calendar", "2022-08-01", "2022-08-03")
    assert (
        "date_dim_pk"
        in run(
            "add-days",
            warehouse.root,
            "2022-08-03",
            9,
            expected_exit_code=EXIT_REJECTED,
        ).err
    )
    run("add-days", warehouse.root, "2022-08-04", 2)
    for step in ("fact_payment", "sales_date"):
        run("step", step, source_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.read(report.SALES_DATE), "amount") == [
        (1,),
        (4,),
        (8,),
    ]
    run(
        "load",
        source_dir,
        warehouse.root,
        "--incremental",
        "--calendar",
        "2022-12-01",
        "2022-12-31",
    )
    assert collect_sorted_rows(warehouse.read(report.SALES_FILM)) == [
        ("Alpha", 103),
        ("Beta", 24),
    ]


def test_rejected_load_reports_constraint_and_violations_path(
    spark, run, warehouse, tmp_path
):
    source_dir = write_scenario(tmp_path / "source", run=0, staff=[{"staff_id": 4}] * 2)
    message = run(
        "load", source_dir, warehouse.root, expected_exit_code=EXIT_REJECTED
    ).err
    assert "staging.staff.staff_id" in message
    assert collect_sorted_rows(
        spark.read.parquet(message.split()[-1]), "key_value", "row_count"
    ) == [(4, 2)]


def test_incompatible_options_exit_with_usage_error(run, warehouse, empty_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("load", empty_dir, warehouse.root, "--backfill", "--skip-unchanged")
    assert "cannot skip unchanged rows" in capsys.readouterr().err


def test_lists_queries_and_shows_or_writes_results(spark, run, tmp_path):
    source_dir = write_scenario(tmp_path / "source", run=2)
    output_dir = tmp_path / "result"
    assert re.search(
        r"never_rented_inventory +The copies that appear", run("queries").out
    )
    assert "inventory_id" in run("query", "never_rented_inventory", source_dir).out
    run("query", "never_rented_inventory", source_dir, "--output", output_dir)
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == [(5,), (6,)]
