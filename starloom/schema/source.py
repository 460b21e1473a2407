"""Operational source tables of the film-rental chain."""

from starloom.schema.table import ID, TIME, Table

FILM = Table(
    "film",
    {
        "film_id": ID,
        "title": "string",
        "description": "string",
        "release_year": "smallint",
        "language_id": ID,
        "rental_duration": "smallint",
        "rental_rate": "decimal(4,2)",
        "length": "smallint",
        "replacement_cost": "decimal(5,2)",
        "rating": "string",
        "last_update": TIME,
        "special_features": "array<string>",
        "fulltext": "string",
    },
    nullable=("description", "release_year", "length", "rating", "special_features"),
    key="film_id",
)

# One row per copy of a film. A soft delete sets ``deleted`` without changing ``last_update``.
INVENTORY = Table(
    "inventory",
    {
        "inventory_id": ID,
        "film_id": ID,
        "store_id": ID,
        "last_update": TIME,
        "deleted": TIME,
    },
    nullable=("deleted",),
    key="inventory_id",
)

RENTAL = Table(
    "rental",
    {
        "rental_id": ID,
        "rental_date": TIME,
        "inventory_id": ID,
        "customer_id": ID,
        "return_date": TIME,
        "staff_id": ID,
    },
    nullable=("return_date",),
    key="rental_id",
)

# ``last_update`` is when the payment was entered. The source may deliver duplicate payments.
PAYMENT = Table(
    "payment",
    {
        "payment_id": ID,
        "customer_id": ID,
        "staff_id": ID,
        "rental_id": ID,
        "amount": "decimal(5,2)",
        "payment_date": TIME,
        "last_update": TIME,
    },
    key="payment_id",
)

STAFF = Table(
    "staff",
    {
        "staff_id": ID,
        "first_name": "string",
        "last_name": "string",
        "store_id": ID,
        "deleted": TIME,
        "last_update": TIME,
    },
    nullable=("deleted",),
    key="staff_id",
)

STORE = Table("store", {"store_id": ID, "address_id": ID}, key="store_id")

ADDRESS = Table(
    "address",
    {"address_id": ID, "address": "string", "district": "string", "city_id": ID},
    key="address_id",
)

CITY = Table("city", {"city_id": ID, "city": "string"}, key="city_id")

# The tables that a warehouse load reads.
LOADED_TABLES = (FILM, INVENTORY, RENTAL, PAYMENT, STAFF, STORE, ADDRESS, CITY)

# Historical snapshots: rows that share a ``snapshot_ts`` form the full table as of that time.
INVENTORY_SNAPSHOT = INVENTORY.named("inventory_snapshot").with_columns(
    snapshot_ts=TIME
)
STAFF_SNAPSHOT = STAFF.named("staff_snapshot").with_columns(snapshot_ts=TIME)

# Submitted inventory edits. A null ``film_id`` or ``store_id`` means the edit does not specify it.
INVENTORY_EDIT = Table(
    "inventory_edit",
    {
        "edit_id": ID,
        "edited_at": TIME,
        "edit_kind": "string",
        "inventory_id": ID,
        "film_id": ID,
        "store_id": ID,
    },
    nullable=("inventory_id", "film_id", "store_id"),
    key="edit_id",
)

# The watermark log of an existing warehouse.
LOAD_LOG = Table("load_log", {"table_name": "string", "update_dt": TIME})

# Inventory tables written by this library: one with edits applied and one sorted for export.
EDITED_INVENTORY = INVENTORY.named("work.inventory")
EXPORTED_INVENTORY = INVENTORY.named("export.inventory")
