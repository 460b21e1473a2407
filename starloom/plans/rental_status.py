"""An accumulating snapshot with one row per rental, updated as its return and payments arrive.

The table is partitioned by rental month. A load rewrites only the partitions that contain updated
rentals; inserts only append files.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import sum_money
from starloom.functions.times import Period
from starloom.plans.batches import apply_once
from starloom.schema.core import FACT_RENTAL_STATUS
from starloom.schema.staging import EARLY_PAYMENT_TOTALS
from starloom.session import run_together
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Warehouse


def upsert_rental_status(
    warehouse: Warehouse,
    rentals_df: DataFrame,
    payments_df: DataFrame,
    period: Period,
    load_no: int,
) -> bool:
    """Upsert the rentals started, returns made and payments recorded during ``period``.

    Consecutive loads must cover consecutive periods. A payment recorded before its rental is held
    in staging until the rental arrives. Returns ``False`` if the load was already applied.
    """

    def upsert(draft: Draft) -> None:
        early_payments_df = draft.read(EARLY_PAYMENT_TOTALS)
        stored_months_df = draft.read(FACT_RENTAL_STATUS).selectExpr(
            "rental_id", "rental_month AS stored_in"
        )
        changes_df = _aggregate_rental_changes(
            rentals_df, payments_df, early_payments_df, period
        )
        with materialized(
            changes_df.join(stored_months_df, "rental_id", "left")
        ) as joined_df:
            _write_rental_status(draft, joined_df, load_no)

    return apply_once(warehouse, FACT_RENTAL_STATUS.name, load_no, upsert)


def _write_rental_status(draft: Draft, changes_df: DataFrame, load_no: int) -> None:
    affected_months = [
        row[0] for row in changes_df.select("stored_in").dropna().distinct().collect()
    ]
    merged_df = _merge_rental_changes(
        draft.read(FACT_RENTAL_STATUS, affected_months), changes_df, load_no
    )
    early_payments_df = changes_df.filter("rental_month IS NULL AND stored_in IS NULL")
    writes = [
        partial(
            draft.replace_partitions, FACT_RENTAL_STATUS, merged_df, affected_months
        ),
        partial(draft.replace, EARLY_PAYMENT_TOTALS, early_payments_df),
    ]
    run_together(draft.spark, writes)


def _aggregate_rental_changes(
    rentals_df: DataFrame,
    payments_df: DataFrame,
    early_payments_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Aggregate the period's changes per rental. ``rental_month`` is set only for new rentals."""
    cumulative_period = Period(end=period.end)
    is_new = period.contains("rental_date")
    is_returned = cumulative_period.contains("rental_date") & period.contains(
        "return_date"
    )
    new_or_returned_df = rentals_df.filter(is_new | is_returned).select(
        "rental_id",
        F.when(is_new, F.year("rental_date") * 100 + F.month("rental_date")).alias(
            "rental_month"
        ),
        F.when(cumulative_period.contains("return_date"), F.col("return_date")).alias(
            "return_date"
        ),
    )
    new_payments_df = payments_df.filter(period.contains("last_update"))
    unapplied_payments_df = new_payments_df.selectExpr(
        "rental_id", "1L AS payment_count", "amount"
    ).unionByName(early_payments_df)
    return (
        new_or_returned_df.unionByName(unapplied_payments_df, allowMissingColumns=True)
        .groupBy("rental_id")
        .agg(
            F.max("rental_month").alias("rental_month"),
            F.max("return_date").alias("return_date"),
            F.coalesce(F.sum("payment_count"), F.lit(0)).alias("payment_count"),
            sum_money("amount").alias("amount"),
        )
    )


def _merge_rental_changes(
    stored_df: DataFrame, changes_df: DataFrame, load_no: int
) -> DataFrame:
    """Apply the changes to the stored rows and add a row for each new rental."""
    updates_df = changes_df.filter("stored_in IS NOT NULL").selectExpr(
        "rental_id", "struct(return_date, payment_count, amount) AS new"
    )
    updated_df = stored_df.join(updates_df, "rental_id", "left").selectExpr(
        "rental_id",
        "rental_month",
        "coalesce(new.return_date, return_date) AS return_date",
        "payment_count + coalesce(new.payment_count, 0) AS payment_count",
        "coalesce(amount + new.amount, amount, new.amount) AS amount",
        "inserted_load",
        f"if(new IS NULL, updated_load, {load_no}) AS updated_load",
    )
    audit_columns = {"inserted_load": F.lit(load_no), "updated_load": F.lit(load_no)}
    inserted_df = changes_df.filter(
        "stored_in IS NULL AND rental_month IS NOT NULL"
    ).withColumns(audit_columns)
    return updated_df.unionByName(inserted_df.drop("stored_in"))
