"""Ad hoc queries against the source tables, used for warehouse maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money
from starloom.functions.times import add_days_to_timestamp, instant
from starloom.operators.edits import INSERT
from starloom.operators.joins import join_date_key, join_point_in_time
from starloom.operators.ordering import rank_rows
from starloom.operators.skew import HotKeys, salted_join
from starloom.operators.unions import union_with_label
from starloom.plans.dimensions import INVENTORY_DIMENSION, STAFF_DIMENSION
from starloom.plans.lookups import rentals_with_film, with_workplace
from starloom.plans.replay import versions_of
from starloom.queries.common import (
    CALENDAR,
    HISTORY,
    RECENT_CHANGES_SINCE,
    RUN_TIME,
    backfill,
    read_table,
    read_tables,
    format_versions,
)
from starloom.schema.source import (
    FILM,
    INVENTORY,
    INVENTORY_EDIT,
    LOADED_TABLES,
    PAYMENT,
    RENTAL,
    STAFF,
)
from starloom.sources.parquet import ParquetSource


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source table that a load reads."""
    source = ParquetSource(spark, source_dir)
    counts = {
        table.name: source.read(table).selectExpr("count(*) AS row_count")
        for table in LOADED_TABLES
    }
    return union_with_label("table_name", counts)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest ``last_update`` of each source table with that column; null if the table is empty."""
    source = ParquetSource(spark, source_dir)
    latest_updates = {
        table.name: source.read(table).selectExpr("max(last_update) AS last_update")
        for table in LOADED_TABLES
        if "last_update" in table.columns
    }
    return union_with_label("table_name", latest_updates)


def film_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each film's rental rate and allowed duration as of the run date."""
    return read_table(spark, source_dir, FILM).selectExpr(
        "film_id",
        "title AS film_title",
        "rental_rate",
        "rental_duration AS days_allowed",
        f"DATE '{RUN_TIME.date()}' AS valid_on",
    )


def film_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a 'Title (year, rating)' shelf label for each film; null if the year or rating is null."""
    label = "concat(title, ' (', release_year, ', ', rating, ')') AS label"
    return read_table(spark, source_dir, FILM).selectExpr("film_id", label)


def films_by_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all films by length in ascending order, nulls last."""
    films = read_table(spark, source_dir, FILM).select("film_id", "title", "length")
    return rank_rows(films, "length", "position").orderBy("position", "film_id")


def live_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory items that are not soft-deleted."""
    return (
        read_table(spark, source_dir, INVENTORY)
        .filter("deleted IS NULL")
        .drop("deleted")
    )


def copies_with_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join inventory items to their film titles, dropping items with no matching film."""
    inventory, films = read_tables(spark, source_dir, INVENTORY, FILM)
    return inventory.join(films, "film_id").select(
        "inventory_id", "store_id", "film_id", "title"
    )


def copy_change_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return when each inventory row would close an SCD2 version: ``deleted`` if set, else ``last_update``."""
    inventory = read_table(spark, source_dir, INVENTORY)
    return inventory.selectExpr(
        "inventory_id", "coalesce(deleted, last_update) AS changed_at"
    )


def days_since_copy_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days from each inventory item's last update to the run time, which all rows share."""
    inventory = read_table(spark, source_dir, INVENTORY).withColumn(
        "run_time", instant(RUN_TIME)
    )
    days_unchanged = "datediff(date(run_time), date(last_update)) AS days_unchanged"
    return inventory.selectExpr("inventory_id", "run_time", days_unchanged)


def copy_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each load's inventory delta: the rows updated or soft-deleted since the previous load."""
    return INVENTORY_DIMENSION.states(ParquetSource(spark, source_dir)).deltas()


def submitted_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the submitted inventory inserts, including duplicates."""
    edits = read_table(spark, source_dir, INVENTORY_EDIT)
    return edits.filter(F.col("edit_kind") == INSERT).drop("edit_kind", "inventory_id")


def employees_changed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employees updated at or after ``RECENT_CHANGES_SINCE``."""
    staff = read_table(spark, source_dir, STAFF)
    return staff.filter(F.col("last_update") >= instant(RECENT_CHANGES_SINCE))


def employee_workplaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the store, address and city of each employee for whom all three lookups match."""
    source = ParquetSource(spark, source_dir)
    resolved_staff = with_workplace(source, source.read(STAFF)).filter("resolved")
    return resolved_staff.select(
        "staff_id", "store_id", "address_id", "address", "city_id", "city_name"
    )


def active_employee_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's active SCD2 version in history mode."""
    active_versions = versions_of(
        ParquetSource(spark, source_dir), STAFF_DIMENSION
    ).filter("is_active")
    return format_versions(
        active_versions, "staff_id", "version_no", "last_name", "city_name"
    )


def rental_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rental's start time and inventory item, pruning the other columns on read."""
    return read_table(
        spark, source_dir, RENTAL.without("customer_id", "return_date", "staff_id")
    )


def weekend_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rentals that started on a Saturday or Sunday."""
    return read_table(spark, source_dir, RENTAL).filter(
        "weekday(rental_date) IN (5, 6)"
    )


def rental_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each rental that has a matching film as 'open', 'late' or 'on_time'."""
    outcome = (
        F.when(F.isnull("return_date"), "open")
        .when(
            F.col("return_date")
            > add_days_to_timestamp("rental_date", "rental_duration"),
            "late",
        )
        .otherwise("on_time")
    )
    rentals = rentals_with_film(ParquetSource(spark, source_dir))
    return rentals.select("rental_id", outcome.alias("outcome"))


def rentals_by_latest_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all rentals by return date in descending order, open rentals first."""
    rentals = read_table(spark, source_dir, RENTAL).select("rental_id", "return_date")
    ranked = rank_rows(rentals, "return_date", "position", descending=True)
    return ranked.orderBy("position", "rental_id")


def rentals_with_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rental once per payment row, or once with null payment columns if it is unpaid."""
    rentals, payments = read_tables(spark, source_dir, RENTAL, PAYMENT)
    rentals = rentals.select("rental_id", "rental_date")
    # Use an inner join: an outer join could not split a skewed rental_id with very many payments.
    paid_rentals = salted_join(
        payments.select("rental_id", "payment_id", "amount"), rentals, "rental_id"
    )
    return _filter_unpaid_rentals(rentals, payments).unionByName(
        paid_rentals, allowMissingColumns=True
    )


def unpaid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rentals with no matching payment."""
    return _filter_unpaid_rentals(*read_tables(spark, source_dir, RENTAL, PAYMENT))


def rentals_of_deleted_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rentals of soft-deleted inventory items, which upsert mode excludes from its facts."""
    rentals, inventory = read_tables(spark, source_dir, RENTAL, INVENTORY)
    deleted_inventory = inventory.filter("deleted IS NOT NULL")
    affected_rentals = salted_join(
        rentals, deleted_inventory, "inventory_id", "left_semi"
    )
    return affected_rentals.select("rental_id", "inventory_id", "rental_date")


def rentals_with_film_at_the_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each rental to every version of its inventory item that was valid at ``rental_date``."""
    source = ParquetSource(spark, source_dir)
    rentals = source.read(RENTAL).select("rental_id", "inventory_id", "rental_date")
    versions = versions_of(source, INVENTORY_DIMENSION)
    column_map = {"version_no": "version_no", "title": "title"}
    hot_keys = HotKeys.find(rentals, "inventory_id")
    return join_point_in_time(
        rentals, versions, "inventory_id", "rental_date", column_map, hot=hot_keys
    )


def rentals_with_day_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rental and optional return date keys of rentals that started within the calendar range."""
    rentals = read_table(spark, source_dir, RENTAL)
    calendar = CALENDAR.rows(spark)
    rentals = join_date_key(rentals, calendar, "rental_date", "rental_date_fk")
    rentals = join_date_key(
        rentals, calendar, "return_date", "return_date_fk", required=False
    )
    return rentals.select("rental_id", "rental_date_fk", "return_date_fk")


def payments_with_day_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payments made within the calendar range, with their date keys."""
    payments = read_table(spark, source_dir, PAYMENT).select(
        "payment_id", "amount", "payment_date"
    )
    return join_date_key(
        payments, CALENDAR.rows(spark), "payment_date", "payment_date_fk"
    )


def payments_while_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payments made between their rental's start and return timestamps, inclusive."""
    payments, rentals = read_tables(spark, source_dir, PAYMENT, RENTAL)
    return (
        salted_join(payments, rentals.drop("customer_id", "staff_id"), "rental_id")
        .filter("payment_date BETWEEN rental_date AND return_date")
        .select("payment_id", "rental_id", "amount", "payment_date")
    )


def payments_in_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast payments to ledger format: a string ID, an integer amount in cents and a date."""
    return read_table(spark, source_dir, PAYMENT).selectExpr(
        "CAST(payment_id AS string) AS voucher",
        "CAST(amount * 100 AS bigint) AS cents",
        "CAST(payment_date AS date) AS booked_on",
    )


def sales_by_copy_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate history-mode revenue by inventory version, as a drill-down of the film mart."""
    loaded = backfill(spark, source_dir, HISTORY)
    sales = loaded.payment_facts.groupBy("inventory_fk").agg(
        sum_money("amount").alias("amount")
    )
    enriched_sales = sales.join(
        loaded.star.copies, F.expr("inventory_fk = inventory_pk")
    )
    return enriched_sales.select("inventory_id", "version_no", "title", "amount")


def _filter_unpaid_rentals(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    return rentals.join(
        payments.select("rental_id").distinct(), "rental_id", "left_anti"
    )
