"""Tests that SCD Type 1 (upsert) loads process only the data they need."""

from datetime import datetime, timedelta
from unittest.mock import patch

from starloom.operators import scd1
from starloom.plans import dimensions
from starloom.plans.colocation import colocated
from starloom.queries.common import UPSERT, backfill
from starloom.schema.core import DIM_INVENTORY
from starloom.schema.table import RANGE_BITS
from starloom.sources.parquet import ParquetSource
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_source

RANGE_SIZE = 1 << RANGE_BITS
START = datetime(2022, 7, 1)


def load_inventory(warehouse, base_dir, day, film_by_inventory_id):
    """Merge one day's inventory changes. A film ID of None marks the item as deleted."""
    updated_at = START + timedelta(day)
    inventory_rows = [
        {"inventory_id": inventory_id, "last_update": updated_at}
        | ({"film_id": film_id} if film_id else {"deleted": updated_at})
        for inventory_id, film_id in film_by_inventory_id.items()
    ]
    path = write_source(
        base_dir / str(day),
        inventory=inventory_rows,
        film=[{"film_id": n} for n in (1, 2)],
    )
    source = ParquetSource(warehouse.spark, path)
    run_time = updated_at + timedelta(hours=1)
    dimensions.refresh_dimension(
        source,
        warehouse,
        run_time,
        dimensions.INVENTORY_DIMENSION,
        dimensions.merge_type1,
    )
    return warehouse.read(DIM_INVENTORY)


def test_merges_only_keys_present_in_delta(warehouse, tmp_path):
    before_df = load_inventory(
        warehouse, tmp_path, 0, dict.fromkeys([1, 2, 3, RANGE_SIZE, RANGE_SIZE + 1], 1)
    )
    with patch.object(scd1, "merge", wraps=scd1.merge) as merge_spy:
        after_df = load_inventory(
            warehouse, tmp_path, 1, {1: 2, 3: 99, RANGE_SIZE: None, RANGE_SIZE + 2: 2}
        )
    assert collect_sorted_rows(merge_spy.call_args.args[0], "inventory_id") == [
        (1,),
        (3,),
        (RANGE_SIZE,),
    ]
    assert set(
        collect_sorted_rows(after_df, "inventory_id", "film_id", "inserted_load")
    ) == {
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
        (RANGE_SIZE + 1, 1, 1),
        (RANGE_SIZE + 2, 2, 2),
    }
    assert (
        after_df.count(),
        after_df.join(before_df, ["inventory_id", "inventory_pk"]).count(),
    ) == (5, 4)


def test_files_are_compacted_after_repeated_merges(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(dimensions, "_FILES_PER_RANGE", 2)
    for day in range(3):
        inventory_df = load_inventory(
            warehouse, tmp_path, day, {day: 1, RANGE_SIZE + day: 1}
        )
    assert (inventory_df.count(), len(inventory_df.inputFiles())) == (6, 2)


def test_bucketed_tables_store_dates_instead_of_timestamps(bucketing, awkward_dir):
    loaded = backfill(bucketing, awkward_dir, UPSERT)
    with colocated(loaded.trade, loaded.star) as (transactions, _, _):
        dtypes = dict(transactions.payments.dtypes + transactions.rentals.dtypes)
    assert {
        dtypes[name] for name in ("payment_date", "rental_date", "return_date")
    } == {"date"}
