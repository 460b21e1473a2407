"""A synthetic two-store scenario, small enough to verify every load by hand.

===========  ==========  ===============================  ===============================
row          1 August    by 10 August                     by 20 August
===========  ==========  ===============================  ===============================
inventory 1  film 1      updated to film 2
inventory 2  film 2      soft-deleted                     restored
inventory 3  film 3      only last_update changed
inventory 4  film 1                                       updated to an unknown film
inventory 5              inserted
inventory 6              inserted and soft-deleted
staff 1      store 1     moved when inventory 1 changed
staff 2      store 2                                      soft-deleted
===========  ==========  ===============================  ===============================

Amounts are powers of two, so each total uniquely identifies the payments it includes.
"""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support.tables import write_source


def august(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2022, 8, day, hour, minute)


RUN_TIMES = (august(1), august(10), august(20))
CHANGE_TIME = august(5, 12)
AFTER_CALENDAR = datetime(2022, 12, 31, 10)

_RENTALS = [
    (1, august(2, 10), 1, 1, august(4)),
    (2, CHANGE_TIME, 1, 1, None),
    (3, august(3, 10), 2, 2, august(4)),
    (4, august(12, 10), 2, 2, august(13)),
    (5, august(8, 10), 3, 2, AFTER_CALENDAR),
    (6, august(9, 10), 4, 2, None),
]
_RENTAL_COLUMNS = (
    "rental_id",
    "rental_date",
    "inventory_id",
    "staff_id",
    "return_date",
)

_PAYMENTS = [
    (1, august(2, 10, 5), 1, 1, Decimal(1)),
    (2, august(6, 10), 1, 2, Decimal(2)),
    (3, CHANGE_TIME, 2, 1, Decimal(4)),
    (4, august(3, 10, 5), 3, 2, Decimal(8)),
    (5, august(12, 10, 5), 4, 2, Decimal(16)),
    (6, august(8, 10, 5), 5, 2, Decimal(32)),
    (7, AFTER_CALENDAR, 5, 1, Decimal(64)),
    (8, august(9, 10), 99, 1, Decimal(128)),
]
_PAYMENT_COLUMNS = ("payment_id", "payment_date", "rental_id", "staff_id", "amount")

_STATIC_TABLES = {
    "film": [
        {"film_id": 1, "title": "Alpha", "length": 90, "rating": "G"},
        {"film_id": 2, "title": "Beta"},
        {"film_id": 3, "title": "Alpha"},
    ],
    "store": [{"store_id": n, "address_id": n} for n in (1, 2)],
    "address": [{"address_id": n, "city_id": n} for n in (1, 2)],
    "city": [{"city_id": 1, "city": "Tver"}, {"city_id": 2, "city": "Omsk"}],
    "rental": [dict(zip(_RENTAL_COLUMNS, row, strict=True)) for row in _RENTALS],
    "payment": [dict(zip(_PAYMENT_COLUMNS, row, strict=True)) for row in _PAYMENTS],
}

_INVENTORY_CHANGES = (
    {1: {"film_id": 1}, 2: {"film_id": 2}, 3: {"film_id": 3}, 4: {"film_id": 1}},
    {
        1: {"film_id": 2, "last_update": CHANGE_TIME},
        2: {"deleted": august(6)},
        3: {"last_update": august(7)},
        5: {"film_id": 1, "last_update": august(8)},
        6: {"film_id": 1, "last_update": august(8), "deleted": august(9)},
    },
    {
        2: {"deleted": None, "last_update": august(15)},
        4: {"film_id": 99, "last_update": august(16)},
    },
)
_STAFF_CHANGES = (
    {1: {"store_id": 1}, 2: {"store_id": 2}},
    {1: {"store_id": 2, "last_update": CHANGE_TIME}},
    {2: {"deleted": august(18)}},
)


def write_scenario(source_dir: Path, run: int, **overrides: list[dict]) -> str:
    """Write the source tables as of run 0, 1 or 2, including snapshots from earlier runs."""
    tables = dict(_STATIC_TABLES)
    for name, changes in (("inventory", _INVENTORY_CHANGES), ("staff", _STAFF_CHANGES)):
        tables[name] = _build_snapshot(f"{name}_id", changes[: run + 1])
        tables[f"{name}_snapshot"] = [
            {**row, "snapshot_ts": RUN_TIMES[prior_run]}
            for prior_run in range(run)
            for row in _build_snapshot(f"{name}_id", changes[: prior_run + 1])
        ]
    return write_source(source_dir, **(tables | overrides))


def _build_snapshot(
    key_column: str, changes: tuple[dict[int, dict], ...]
) -> list[dict]:
    rows = {}
    for change in changes:
        for row_id, values in change.items():
            rows[row_id] = {key_column: row_id, **rows.get(row_id, {}), **values}
    return list(rows.values())
