"""Data quality checks to run on the source before loading."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.findings import explode_true_conditions
from starloom.operators import checks
from starloom.operators.edits import DELETE, INSERT, RESTORE, UPDATE, is_edit_kind
from starloom.operators.ordering import with_preceding_max
from starloom.operators.sketches import find_frequent_values
from starloom.operators.unions import union_all, union_with_label
from starloom.plans.dimensions import DIMENSIONS
from starloom.plans.takings import aggregate_daily_takings
from starloom.schema.source import (
    ADDRESS,
    CITY,
    FILM,
    INVENTORY,
    INVENTORY_EDIT,
    LOADED_TABLES,
    PAYMENT,
    RENTAL,
    STAFF,
    STORE,
)
from starloom.schema.table import Table
from starloom.sources.base import Source

# (child, parent) table pairs. Each foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (PAYMENT, RENTAL),
    (PAYMENT, STAFF),
    (RENTAL, INVENTORY),
    (RENTAL, STAFF),
    (INVENTORY, FILM),
    (INVENTORY, STORE),
    (STAFF, STORE),
    (STORE, ADDRESS),
    (ADDRESS, CITY),
)

# Timestamp columns whose dates must exist in the calendar.
DATE_FOREIGN_KEYS = (
    (PAYMENT, "payment_date"),
    (RENTAL, "rental_date"),
    (RENTAL, "return_date"),
)

# Column limits in the warehouse's relational schema: text lengths in characters, 16-bit IDs,
# 32-bit IDs (in addition to every primary key), and the maximum daily total.
TEXT_LIMITS = {
    "film": {"title": 255, "rating": 10},
    "staff": {"first_name": 45, "last_name": 45},
    "address": {"address": 50, "district": 20},
    "city": {"city": 50},
}
SHORT_IDS = {
    "inventory": ("film_id", "store_id"),
    "rental": ("customer_id", "staff_id"),
    "payment": ("customer_id", "staff_id"),
    "staff": ("store_id",),
    "store": ("address_id",),
    "address": ("city_id",),
}
INTEGER_IDS = {"rental": ("inventory_id",), "payment": ("rental_id",)}
DAILY_TOTAL_LIMIT = Decimal("99999.99")

# Join and grouping keys used when loading the large tables.
JOIN_COLUMNS = (
    (PAYMENT, ("staff_id", "customer_id")),
    (RENTAL, ("staff_id", "inventory_id")),
    (INVENTORY, ("film_id",)),
)


def find_missing_required_values(source: Source) -> DataFrame:
    """Find required values that are null in edits or would be null after dimension lookups."""
    required_when = {
        "film_id": is_edit_kind(INSERT),
        "store_id": is_edit_kind(INSERT),
        "inventory_id": is_edit_kind(UPDATE, DELETE, RESTORE),
    }
    edit_nulls = checks.find_null_violations(
        source.read(INVENTORY_EDIT), "edit_id", required_when
    )
    findings = {INVENTORY_EDIT.name: edit_nulls.distinct()}
    for dimension in DIMENSIONS:
        enriched = dimension.look_up(source, source.read(dimension.origin))
        base_cols = (dimension.table.key, *dimension.origin.columns)
        lookup_cols = {
            name: True for name in dimension.table.required if name not in base_cols
        }
        findings[f"dim_{dimension.name}"] = checks.find_null_violations(
            enriched, dimension.natural_key, lookup_cols
        )
    return union_with_label("table_name", findings)


def find_duplicate_keys(source: Source) -> DataFrame:
    """Find duplicate primary keys in the source tables and the edit batch."""
    tables = (*LOADED_TABLES, INVENTORY_EDIT)
    findings = {
        table.name: checks.repeated_keys(source.read(table), table.key)
        for table in tables
    }
    return union_with_label("table_name", findings).withColumnRenamed(
        "row_count", "occurrences"
    )


def find_foreign_key_violations(source: Source, calendar: DataFrame) -> DataFrame:
    """Find orphan foreign keys and dates missing from the calendar, labelled by ``link``."""
    findings = {
        f"{table.name}.{parent.key}": checks.find_orphan_keys(
            source.read(table), F.col(parent.key), source.read(parent), parent.key
        )
        for table, parent in FOREIGN_KEYS
    }
    for table, column in DATE_FOREIGN_KEYS:
        findings[f"{table.name}.{column}"] = checks.find_orphan_keys(
            source.read(table), date_key(column), calendar, "date_dim_pk"
        )
    return union_with_label("link", findings).withColumnRenamed(
        "key_value", "missing_key"
    )


def count_oversized_values(source: Source) -> DataFrame:
    """Count values that exceed the warehouse's relational schema limits, per ``table.column``.

    These values still load because the Parquet tables use wider types. They only matter when
    exporting the tables to a database with the narrower types.
    """
    counts = [
        _qualify_column_names(
            table.name,
            checks.count_limit_violations(
                source.read(table), _build_size_checks(table)
            ),
        )
        for table in LOADED_TABLES
    ]
    daily_limit = {"amount": checks.fits_magnitude("amount", DAILY_TOTAL_LIMIT)}
    daily_violations = checks.count_limit_violations(
        aggregate_daily_takings(source.read(PAYMENT)), daily_limit
    )
    return union_all([*counts, _qualify_column_names("sales_date", daily_violations)])


def find_timestamp_anomalies(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Find rentals returned or paid before they began, or begun while the item was rented out."""
    # An open rental sorts after every returned one.
    intervals = rentals.selectExpr(
        "inventory_id",
        "rental_date",
        "rental_id",
        "struct(return_date IS NULL AS is_open, return_date) AS ending",
    )
    intervals = with_preceding_max(
        intervals, "inventory_id", ["rental_date", "rental_id"], "ending", "earlier"
    )
    first_payments = payments.groupBy("rental_id").agg(
        F.min("payment_date").alias("first_paid")
    )
    conditions = {
        "return_before_rental": F.expr("ending.return_date < rental_date"),
        "paid_before_rental": F.expr("first_paid < rental_date"),
        "copy_already_out": F.expr(
            "earlier.is_open OR earlier.return_date > rental_date"
        ),
    }
    return intervals.join(first_payments, "rental_id", "left").select(
        "rental_id", explode_true_conditions(conditions).alias("finding")
    )


def profile_columns(source: Source) -> DataFrame:
    """Return row, null and distinct counts for every column of the tables that change daily."""
    tables = (INVENTORY, STAFF, RENTAL, PAYMENT)
    return union_with_label(
        "table_name", {t.name: checks.profile(source.read(t)) for t in tables}
    )


def hot_keys(source: Source, min_fraction: float = 0.01) -> DataFrame:
    """Find skewed join keys that account for at least ``min_fraction`` of a large table's rows."""
    return union_all(
        _qualify_column_names(
            table.name, find_frequent_values(source.read(table), columns, min_fraction)
        )
        for table, columns in JOIN_COLUMNS
    )


def _build_size_checks(table: Table) -> dict[str, Column]:
    max_lengths = TEXT_LIMITS.get(table.name, {})
    bit_widths = dict.fromkeys((table.key, *INTEGER_IDS.get(table.name, ())), 32)
    bit_widths |= dict.fromkeys(SHORT_IDS.get(table.name, ()), 16)
    text_checks = {
        name: checks.fits_length(name, length) for name, length in max_lengths.items()
    }
    return text_checks | {
        name: checks.fits_bits(name, width) for name, width in bit_widths.items()
    }


def _qualify_column_names(table_name: str, findings: DataFrame) -> DataFrame:
    return findings.withColumn(
        "column_name", F.concat(F.lit(f"{table_name}."), "column_name")
    )
