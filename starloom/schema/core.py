"""The star schema: three dimension tables and two fact tables, linked by surrogate keys."""

from dataclasses import replace

from pyspark.sql import DataFrame

from starloom.schema.table import ID, MONEY, TIME, Table, build_id_range_expr

DIM_DATE = Table(
    "core.dim_date",
    {
        "date_dim_pk": "int",
        "date_actual": "date",
        "epoch": "bigint",
        "day_suffix": "string",
        "day_name": "string",
        "day_of_week": "int",
        "day_of_month": "int",
        "day_of_quarter": "int",
        "day_of_year": "int",
        "week_of_month": "int",
        "week_of_year": "int",
        "week_of_year_iso": "string",
        "month_actual": "int",
        "month_name": "string",
        "month_name_abbreviated": "string",
        "quarter_actual": "int",
        "quarter_name": "string",
        "year_actual": "int",
        "first_day_of_week": "date",
        "last_day_of_week": "date",
        "first_day_of_month": "date",
        "last_day_of_month": "date",
        "first_day_of_quarter": "date",
        "last_day_of_quarter": "date",
        "first_day_of_year": "date",
        "last_day_of_year": "date",
        "mmyyyy": "string",
        "mmddyyyy": "string",
        "weekend_indr": "boolean",
    },
    key="date_dim_pk",
)

# Base columns of the inventory and staff dimensions, regardless of SCD type.
DIM_INVENTORY = Table(
    "core.dim_inventory",
    {
        "inventory_pk": ID,
        "inventory_id": ID,
        "film_id": ID,
        "title": "string",
        "rental_duration": "smallint",
        "rental_rate": "decimal(4,2)",
        "length": "smallint",
        "rating": "string",
    },
    nullable=("length", "rating"),
    key="inventory_pk",
    natural_key="inventory_id",
)

DIM_STAFF = Table(
    "core.dim_staff",
    {
        "staff_pk": ID,
        "staff_id": ID,
        "first_name": "string",
        "last_name": "string",
        "address": "string",
        "district": "string",
        "city_name": "string",
    },
    key="staff_pk",
    natural_key="staff_id",
)


def as_type1(dimension: Table) -> Table:
    """Return the SCD Type 1 definition: one row per member, with the load that inserted it."""
    scd1_table = dimension.with_columns(inserted_load="int")
    return (
        scd1_table.by_range_of(scd1_table.natural_key)
        if scd1_table.natural_key
        else scd1_table
    )


def as_type2(dimension: Table) -> Table:
    """Return the SCD Type 2 definition: one row per version of a member.

    Active versions in ID range ``r`` are stored in partition ``2r``. Expired versions, which are
    immutable, are stored in partition ``2r + 1``.
    """
    scd2_table = dimension.with_columns(
        version_no="int",
        effective_date_from=TIME,
        effective_date_to=TIME,
        is_active="boolean",
    )
    if not scd2_table.natural_key:
        return scd2_table
    partition_expr = (
        f"2 * {build_id_range_expr(scd2_table.natural_key)} + int(NOT is_active)"
    )
    return replace(scd2_table, partition_by=partition_expr)


def is_type2(dimension: DataFrame) -> bool:
    """Return whether the DataFrame is an SCD Type 2 dimension."""
    return "version_no" in dimension.columns


FACT_PAYMENT = Table(
    "core.fact_payment",
    {
        "payment_pk": ID,
        "payment_id": ID,
        "rental_id": ID,
        "amount": MONEY,
        "payment_date_fk": "int",
        "inventory_fk": ID,
        "staff_fk": ID,
    },
    key="payment_pk",
    generates_key=True,
    foreign_keys={
        "payment_date_fk": DIM_DATE,
        "inventory_fk": DIM_INVENTORY,
        "staff_fk": DIM_STAFF,
    },
    partition_by="payment_date_fk div 100",
)

# ``cnt`` is the rental's payment count, or 1 for an unpaid rental.
FACT_RENTAL = Table(
    "core.fact_rental",
    {
        "rental_pk": ID,
        "rental_id": ID,
        "inventory_fk": ID,
        "staff_fk": ID,
        "rental_date_fk": "int",
        "return_date_fk": "int",
        "cnt": "bigint",
        "amount": MONEY,
    },
    nullable=("return_date_fk", "amount"),
    key="rental_pk",
    generates_key=True,
    foreign_keys={
        "inventory_fk": DIM_INVENTORY,
        "staff_fk": DIM_STAFF,
        "rental_date_fk": DIM_DATE,
        "return_date_fk": DIM_DATE,
    },
    partition_by="rental_date_fk div 100",
)

FACTS = (FACT_PAYMENT, FACT_RENTAL)

# Exactly one row per payment, with placeholder values for failed lookups.
FACT_PAYMENT_COMPLETE = Table(
    "core.fact_payment_complete",
    {
        "payment_id": ID,
        "amount": MONEY,
        "payment_date_fk": "int",
        "film_title": "string",
        "city_name": "string",
        "resolved": "boolean",
    },
)

# Accumulating snapshot: one row per rental, updated as its return and payments arrive.
FACT_RENTAL_STATUS = Table(
    "core.fact_rental_status",
    {
        "rental_id": ID,
        "rental_month": "int",
        "return_date": TIME,
        "payment_count": "bigint",
        "amount": MONEY,
        "inserted_load": "int",
        "updated_load": "int",
    },
    nullable=("return_date", "amount"),
    key="rental_id",
    partition_by="rental_month",
)

# Payments joined to their rentals, without dimension lookups.
RENTAL_PAYMENT = Table(
    "core.rental_payment",
    {
        "payment_id": ID,
        "rental_id": ID,
        "inventory_id": ID,
        "amount": MONEY,
        "days_after": "int",
    },
)

# Inventory history derived from full source snapshots, ignoring change timestamps.
INVENTORY_HISTORY = Table(
    "core.inventory_history",
    {
        "inventory_id": ID,
        "version_no": "int",
        "film_id": ID,
        "store_id": ID,
        "valid_from": TIME,
        "valid_to": TIME,
    },
    nullable=("valid_to",),
)

# Consecutive surrogate keys assigned to payment rows, with the batch each row arrived in.
PAYMENT_KEYS = Table(
    "core.payment_keys",
    {"payment_pk": ID, "payment_id": ID, "batch_no": "int"},
    key="payment_pk",
)
