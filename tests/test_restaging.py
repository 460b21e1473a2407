"""Tests for syncing a staging table with a source that has no change timestamps."""

import pytest

from starloom.plans.staging import restage
from starloom.schema import staging
from starloom.schema.source import RENTAL
from starloom.sources.base import PatchedSource
from starloom.sources.parquet import ParquetSource
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("rows", "files"), [(100_000, 2), (100, 1)], ids=["large", "small"]
)
def test_restage_compacts_only_small_partitions(
    spark, warehouse, empty_dir, rows, files
):
    def make_source(start_id, inventory_id_expr):
        rentals_df = spark.range(start_id, start_id + rows, numPartitions=2).selectExpr(
            "id AS rental_id",
            "TIMESTAMP_NTZ '2022-01-01' AS rental_date",
            f"{inventory_id_expr} AS inventory_id",
            "1 AS customer_id",
            "NULL AS return_date",
            "1 AS staff_id",
        )
        return PatchedSource(ParquetSource(spark, empty_dir), {RENTAL.name: rentals_df})

    draft = warehouse.draft()
    table = staging.RENTAL_BY_ID
    restage(draft, make_source(0, "1"), table, "rental_id")
    changed_keys_df = restage(
        draft, make_source(1, "if(id = 50, 2, 1)"), table, "rental_id"
    )
    assert collect_sorted_rows(changed_keys_df) == [(0,), (50,), (rows,)]
    assert len(draft.read(table).inputFiles()) == files
