"""Staging tables, which hold one load's full or incremental extract from the source.

Key constraints are not enforced in this layer, so duplicate source rows are preserved.
"""

from dataclasses import replace

from starloom.schema import source
from starloom.schema.table import ID, MONEY, TIME, Table

# One row per incrementally extracted table and load. A table's latest row is its watermark.
LOAD_LOG = source.LOAD_LOG.named("staging.last_update")

FILM = source.FILM.named("staging.film")
INVENTORY = replace(source.INVENTORY, name="staging.inventory", notes_ranges=True)
RENTAL = source.RENTAL.named("staging.rental")
PAYMENT = (
    source.PAYMENT.named("staging.payment")
    .without("last_update")
    .with_columns(amount=MONEY)
)
STAFF = replace(source.STAFF, name="staging.staff", notes_ranges=True)
STORE = source.STORE.named("staging.store")
ADDRESS = source.ADDRESS.named("staging.address")
CITY = source.CITY.named("staging.city")

# A full load of staff does not need the change timestamps.
STAFF_FULL_LOAD = STAFF.without("deleted", "last_update")

# Staging tables keyed by source table name.
TABLES_BY_SOURCE_NAME = {
    table.name.removeprefix("staging."): table
    for table in (FILM, INVENTORY, RENTAL, PAYMENT, STAFF, STORE, ADDRESS, CITY)
}

# Partitioned layouts for jobs that update these tables incrementally.
PAYMENT_BY_ID = PAYMENT.by_range_of("payment_id")
PAYMENT_BY_RENTAL = PAYMENT.by_range_of("rental_id")
RENTAL_BY_ID = RENTAL.by_range_of("rental_id")


def get_merged_rows_table(staging_table: Table) -> Table:
    """Define the table tracking which rows of each load a stream has merged into the dimension."""
    columns = {staging_table.key: ID, "load_no": "int"}
    return Table(f"{staging_table.name}_merged", columns).by_range_of(staging_table.key)


# Payments that arrived before their rental, as per-rental totals and as individual rows.
EARLY_PAYMENT_TOTALS = Table(
    "staging.early_payment_totals",
    {"rental_id": ID, "payment_count": "bigint", "amount": MONEY},
)
EARLY_PAYMENTS = Table(
    "staging.early_payments",
    {"payment_id": ID, "rental_id": ID, "amount": MONEY, "payment_day": "date"},
).by_range_of("rental_id")
UNKEYED_PAYMENTS = PAYMENT_BY_RENTAL.named("staging.unkeyed_payments").without(
    "customer_id"
)

# Rentals received from the stream so far, with only the columns needed for the payment join.
ARRIVED_RENTALS = Table(
    "staging.arrived_rentals",
    {"rental_id": ID, "inventory_id": ID, "rental_day": "date"},
).by_range_of("rental_id")

# For each inventory item edited by a stream, the latest edit to each column and the value it set.
_SET_ID, _SET_TIME = (
    f"struct<edited_at:{TIME},edit_id:{ID},value:{dtype}>" for dtype in (ID, TIME)
)
NET_EDITS = Table(
    "staging.net_edits",
    {
        "inventory_id": ID,
        "new_film_id": _SET_ID,
        "new_store_id": _SET_ID,
        "new_last_update": _SET_TIME,
        "new_deleted": _SET_TIME,
    },
    nullable=("new_film_id", "new_store_id", "new_last_update", "new_deleted"),
).by_range_of("inventory_id")
