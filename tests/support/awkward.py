"""Synthetic source data with as many edge cases as its declared constraints allow.

All values are drawn from small pools, so ties, boundary values and orphaned foreign keys are
common. The pools contain extreme IDs, timestamps at the open-ended bounds and at every cutoff,
timestamps in a DST gap, and strings that differ only in case, whitespace or Unicode normalization.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

_TICK = timedelta(microseconds=1)
_BOUNDARY_TIMES = [
    datetime(1900, 1, 1),
    datetime(2007, 1, 1),
    datetime(2021, 1, 1),
    datetime(2021, 7, 5, 3),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 8, 1),
    datetime(2022, 8, 4),
    datetime(2022, 8, 6),
    datetime(2022, 12, 24),
    datetime(2022, 12, 31),
    datetime(2023, 1, 3),
]
_TIMES = [
    boundary + offset * _TICK
    for boundary in _BOUNDARY_TIMES
    for offset in (-1, 0, 0, 0, 500_000)
]
_IDS = [
    *range(-1, 40),
    32_767,
    32_768,
    -32_769,
    2**31 - 1,
    2**31,
    -(2**62),
    2**53 + 1,
    2**62,
]
_TEXTS = [
    "Zoe",
    "zoe",
    "Zoe ",
    "Zo\u00e9",
    "Zoe\u0301",
    "",
    "Unknown",
    "🎬" * 10,
    "Я" * 256,
]
_AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.01", "4.99", "-4.99", "999.99", "-999.99")
]
_KINDS = ["insert", "update", "update", "delete", "restore", "UPDATE", "delete "]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def choice_or_none(values: list, non_null_probability: float = 0.75):
        return choice(values) if rng.random() < non_null_probability else None

    def sample_ids(ids: list[int]) -> list[int]:
        return [key for key in ids if rng.random() < 0.9]

    film_ids, location_ids, staff_ids = (
        rng.sample(_IDS, count) for count in (14, 6, 12)
    )
    inventory_ids = _IDS
    rental_ids = [*_IDS, *range(100, 300)]

    def make_inventory_row(key: int) -> dict:
        return {
            "inventory_id": key,
            "film_id": choice(film_ids),
            "store_id": choice(location_ids),
        }

    def make_staff_row(key: int) -> dict:
        return {
            "staff_id": key,
            "last_name": choice(_TEXTS),
            "store_id": choice(location_ids),
        }

    def make_snapshots_and_current_rows(
        keys: list[int], make_row
    ) -> tuple[list[dict], list[dict]]:
        latest, snapshots = {}, []
        for snapshot_ts in [
            *sorted(rng.sample(_BOUNDARY_TIMES[1:-1], rng.randint(2, 4))),
            None,
        ]:
            for key in keys:
                if key not in latest or rng.random() < 0.3:
                    latest[key] = {**latest.get(key, {}), **make_row(key)}
                if "deleted" not in latest[key] or rng.random() < 0.6:
                    latest[key] |= {
                        "last_update": choice(_TIMES),
                        "deleted": choice_or_none(_TIMES, 0.2),
                    }
            snapshots += [
                {**latest[key], "snapshot_ts": snapshot_ts} for key in sample_ids(keys)
            ]
        current_rows = [row for row in snapshots if row["snapshot_ts"] is None]
        return [row for row in snapshots if row["snapshot_ts"]], current_rows

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows[:40], k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    tables = {
        "film": [
            {
                "film_id": key,
                "title": choice(_TEXTS),
                "description": choice_or_none(["", "two\nlines"]),
                "release_year": choice_or_none([1999]),
                "rental_duration": choice([-1, 0, 3, 5, 32_767]),
                "length": choice_or_none([90, 91]),
                "replacement_cost": choice(_AMOUNTS),
                "rating": choice_or_none(_TEXTS),
                "special_features": choice_or_none([[], [None], ["b", "a"]]),
            }
            for key in sample_ids(film_ids)
        ],
        "store": [
            {"store_id": key, "address_id": choice(location_ids)}
            for key in sample_ids(location_ids)
        ],
        "address": [
            {
                "address_id": key,
                "district": choice(_TEXTS),
                "city_id": choice(location_ids),
            }
            for key in sample_ids(location_ids)
        ],
        "city": [
            {"city_id": key, "city": choice(_TEXTS)} for key in sample_ids(location_ids)
        ],
        "rental": [
            {
                "rental_id": key,
                "rental_date": choice(_TIMES),
                "inventory_id": choice(inventory_ids),
                "customer_id": choice(_IDS),
                "return_date": choice_or_none(_TIMES),
                "staff_id": choice(staff_ids),
            }
            for key in sample_ids(rental_ids)
        ],
        "payment": add_duplicates(
            [
                {
                    "payment_id": key,
                    "customer_id": choice(_IDS),
                    "staff_id": choice(staff_ids),
                    "rental_id": choice(rental_ids),
                    "amount": choice(_AMOUNTS),
                    "payment_date": choice(_TIMES),
                    "last_update": choice(_TIMES),
                }
                for key in [*_IDS, *range(100, 500)]
            ]
        ),
        "inventory_edit": add_duplicates(
            [
                {
                    "edit_id": key,
                    "edited_at": choice(_TIMES[-15:]),
                    "edit_kind": choice(_KINDS),
                    "inventory_id": choice_or_none(inventory_ids, 0.9),
                    "film_id": choice_or_none(film_ids),
                    "store_id": choice_or_none(location_ids),
                }
                for key in [*_IDS, *range(100, 200)]
            ]
        ),
        "load_log": [
            {"table_name": name, "update_dt": choice(_TIMES)}
            for name in rng.choices(
                ["staging.inventory", "staging.staff", "Staging.film"], k=4
            )
        ],
    }
    tables["inventory_snapshot"], tables["inventory"] = make_snapshots_and_current_rows(
        inventory_ids, make_inventory_row
    )
    tables["staff_snapshot"], tables["staff"] = make_snapshots_and_current_rows(
        staff_ids, make_staff_row
    )
    return tables
