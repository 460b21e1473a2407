"""The two large transaction tables, with their hot keys for skew-aware joins."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starloom.operators.skew import HotKeys
from starloom.schema.source import PAYMENT, RENTAL
from starloom.session import run_together
from starloom.sources.base import Source


@dataclass(frozen=True)
class Transactions:
    """Payments and rentals, with their hot staff, rental and inventory keys."""

    payments: DataFrame
    rentals: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, payments_df: DataFrame, rentals_df: DataFrame) -> Transactions:
        """Create an instance, detecting hot keys once for all downstream joins."""
        jobs = [
            partial(HotKeys.find, payments_df, "staff_id", "rental_id"),
            partial(HotKeys.find, rentals_df, "staff_id", "inventory_id"),
        ]
        payment_hot_keys, rental_hot_keys = run_together(rentals_df.sparkSession, jobs)
        propagated_hot_keys = payment_hot_keys.passed_on(
            rentals_df, "rental_id", "inventory_id"
        )
        return cls(
            payments_df,
            rentals_df,
            payment_hot_keys | rental_hot_keys | propagated_hot_keys,
        )

    @classmethod
    def read(cls, source: Source) -> Transactions:
        """Read all payments and rentals from a source."""
        return cls.of(source.read(PAYMENT), source.read(RENTAL))

    def with_rented_copy(self, payments_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join payments to rentals on ``rental_id`` to add ``inventory_id``."""
        rental_inventory_df = self.rentals.select("rental_id", "inventory_id")
        return self.hot.join(payments_df, rental_inventory_df, "rental_id", how)
