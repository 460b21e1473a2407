"""Audits that explain discrepancies between the fact tables and the source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import truncate_to_month
from starloom.functions.money import sum_money, coalesce_zero
from starloom.operators.intervals import compute_interval_coverage
from starloom.operators.joins import IntervalBounds, join_date_key, join_point_in_time
from starloom.operators.unions import union_with_label
from starloom.plans.trade import Transactions
from starloom.schema.table import MONEY
from starloom.session import run_together
from starloom.sources.scratch import materialize


@dataclass(frozen=True)
class FactTracer:
    """Follows events through the look-ups of a history-mode load with closed bounds.

    Each source row comes back exactly once, with the numbers of ``copy_versions`` and
    ``staff_versions`` that it matches, the number of ``facts`` that it gives, and the first
    ``reason`` why it gives none.
    """

    trade: Transactions
    copy_coverage: DataFrame
    staff_coverage: DataFrame
    calendar: DataFrame

    @classmethod
    def of(
        cls,
        trade: Transactions,
        dim_inventory: DataFrame,
        dim_staff: DataFrame,
        calendar: DataFrame,
    ) -> FactTracer:
        """Build a tracer from the inventory and staff dimension versions."""
        jobs = [
            lambda: materialize(
                compute_interval_coverage(dim_inventory, "inventory_id")
            ),
            lambda: materialize(compute_interval_coverage(dim_staff, "staff_id")),
        ]
        return cls(trade, *run_together(calendar.sparkSession, jobs), calendar)

    def payments(self) -> DataFrame:
        """Return the lookup trace for each payment row."""
        return self._trace(
            self.trade.with_rented_copy(self.trade.payments, "left"), "payment_date"
        )

    def rentals(self) -> DataFrame:
        """Return the lookup trace for each rental."""
        return self._trace(self.trade.rentals, "rental_date")

    def _trace(self, events: DataFrame, time_col: str) -> DataFrame:
        for coverage, join_key, aliases in (
            (self.copy_coverage, "inventory_id", {"versions": "copy_versions"}),
            (self.staff_coverage, "staff_id", {"versions": "staff_versions"}),
        ):
            options = {
                "bounds": IntervalBounds.HALF_OPEN,
                "how": "left",
                "hot": self.trade.hot,
            }
            events = join_point_in_time(
                events, coverage, join_key, time_col, aliases, **options
            )
        events = join_date_key(
            events, self.calendar, time_col, "date_fk", required=False
        )
        reason = (
            F.when(F.isnull("inventory_id"), "no_rental")
            .when(F.isnull("copy_versions"), "no_copy_version")
            .when(F.isnull("staff_versions"), "no_staff_version")
            .when(F.isnull("date_fk"), "outside_calendar")
        )
        return events.withColumn("reason", reason).withColumn(
            "facts", F.expr("if(reason IS NULL, copy_versions * staff_versions, 0)")
        )


def find_dropped_events(payment_trace: DataFrame, rental_trace: DataFrame) -> DataFrame:
    """Return the payments and rentals that produce no fact row, with the reason for each."""
    traces = {
        "payment": payment_trace.selectExpr("payment_id AS source_id", "reason"),
        "rental": rental_trace.selectExpr("rental_id AS source_id", "reason"),
    }
    dropped = union_with_label("fact", traces).filter("reason IS NOT NULL")
    return dropped.groupBy("fact", "source_id", "reason").agg(
        F.count("*").alias("source_rows")
    )


def find_double_counted_payments(payment_trace: DataFrame) -> DataFrame:
    """Return payments that fan out across dimension versions, with the resulting excess revenue."""
    return (
        payment_trace.filter("facts > 1")
        .groupBy("payment_id", "copy_versions", "staff_versions")
        .agg(
            F.count("*").alias("source_rows"),
            F.sum("facts").alias("fact_rows"),
            sum_money(F.expr("amount * int(facts - 1)")).alias("excess_amount"),
        )
    )


def reconcile_monthly_totals(payment_trace: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and amounts: source - dropped + extra = fact."""
    rows_per_payment = {
        "source": "1",
        "dropped": "int(facts = 0)",
        "extra": "int(greatest(facts - 1, 0))",
        "fact": "int(facts)",
    }
    aggregations = []
    for name, multiplier in rows_per_payment.items():
        aggregations.append(
            F.sum(F.expr(f"payments * {multiplier}")).alias(f"{name}_rows")
        )
        aggregations.append(
            sum_money(F.expr(f"amount * {multiplier}")).alias(f"{name}_amount")
        )
    month = truncate_to_month(F.col("payment_date")).alias("month_start")
    subtotals = payment_trace.groupBy(month, "facts").agg(
        F.count("*").alias("payments"), sum_money("amount").alias("amount")
    )
    return subtotals.groupBy("month_start").agg(*aggregations)


def find_misattributed_payments(
    trade: Transactions, dim_inventory: DataFrame
) -> DataFrame:
    """Find payments credited to the wrong film due to relabelling between rental and payment."""
    # Few inventory items ever change film, so only their rentals need to be joined to payments.
    item_window = Window.partitionBy("inventory_id")
    is_relabelled = F.min("film_id").over(item_window) < F.max("film_id").over(
        item_window
    )
    versions = materialize(
        dim_inventory.withColumn("is_relabelled", is_relabelled)
        .filter("is_relabelled")
        .select("inventory_id", "film_id", "effective_date_from", "effective_date_to")
    )

    def with_film_id(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        aliases = {"film_id": output_col}
        return join_point_in_time(
            df, versions, "inventory_id", time_col, aliases, hot=trade.hot
        )

    rentals = with_film_id(trade.rentals, "rental_date", "rented_film_id")
    rentals = rentals.select("rental_id", "inventory_id", "rented_film_id")
    payments = trade.hot.join(trade.payments, rentals, "rental_id")
    misattributed = with_film_id(payments, "payment_date", "credited_film_id").filter(
        "rented_film_id != credited_film_id"
    )
    return misattributed.select(
        "payment_id",
        "rented_film_id",
        "credited_film_id",
        "rental_id",
        F.col("amount").cast(MONEY),
    ).distinct()


def compare_revenue(key: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum both inputs by ``key`` and compute their ``difference`` (left minus right).

    Each input has ``key`` and one amount column, whose name is preserved. A side with no amounts
    has a null total, treated as zero in the difference. Both sides are aggregated in one shuffle.
    """
    left_col, right_col = (df.drop(key).columns[0] for df in (left, right))
    totals = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy(key)
        .agg(sum_money(left_col).alias(left_col), sum_money(right_col).alias(right_col))
    )
    return totals.withColumn(
        "difference", (coalesce_zero(left_col) - coalesce_zero(right_col)).cast(MONEY)
    )


def find_rental_revenue_mismatches(
    rental_facts: DataFrame, payment_facts: DataFrame
) -> DataFrame:
    """Find rentals whose revenue differs between the rental and payment fact tables."""
    return compare_revenue(
        "rental_id",
        rental_facts.selectExpr("rental_id", "amount AS rental_fact_amount"),
        payment_facts.selectExpr("rental_id", "amount AS payment_fact_amount"),
    ).filter("difference != 0")


def compute_film_restatement(
    history_sales: DataFrame, upsert_sales: DataFrame
) -> DataFrame:
    """Compute the film mart's revenue difference per title: upsert mode minus history mode."""
    return compare_revenue(
        "film_title",
        upsert_sales.selectExpr("film_title", "amount AS upsert_amount"),
        history_sales.selectExpr("film_title", "amount AS history_amount"),
    ).select("film_title", "history_amount", "upsert_amount", "difference")


def find_restated_days(earlier_sales: DataFrame, later_sales: DataFrame) -> DataFrame:
    """Find days whose revenue differs between two releases of the daily mart."""
    return (
        compare_revenue(
            "date_sort",
            later_sales.selectExpr("date_sort", "amount AS amount_after"),
            earlier_sales.selectExpr("date_sort", "amount AS amount_before"),
        )
        .filter("difference != 0")
        .select("date_sort", "amount_before", "amount_after", "difference")
    )
