"""Tests that bucketed joins produce the same facts as regular joins, without a shuffle."""

import pytest

from starloom.operators.skew import HOT_ROWS_SETTING
from starloom.plans.colocation import BUCKET_ROWS_SETTING, colocated
from starloom.plans.facts import fact_rows
from starloom.plans.trade import Transactions
from starloom.queries.common import HALF_OPEN_HISTORY, HISTORY, UPSERT, backfill
from starloom.schema import core
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize("options", [HISTORY, HALF_OPEN_HISTORY, UPSERT])
def test_bucketed_joins_produce_same_facts_without_shuffle(
    bucketing, awkward_dir, options
):
    loaded = backfill(bucketing, awkward_dir, options)
    with colocated(loaded.trade, loaded.star) as (
        transactions,
        star_schema,
        is_bucketed,
    ):
        assert is_bucketed
        for table in core.FACTS:
            fact_df = fact_rows(table, transactions, star_schema)
            assert "Exchange hashpartitioning" not in get_physical_plan(
                fact_df, "simple"
            )
            assert (
                collect_sorted_rows(fact_df)
                == collect_sorted_rows(fact_rows(table, loaded.trade, loaded.star))
                != []
            )
    assert bucketing.sql("SHOW TABLES LIKE 'starloom_*'").isEmpty()


def test_skips_bucketing_for_skewed_or_duplicate_rentals(bucketing, awkward_dir):
    session = bucketing.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, bucketing.conf.get(BUCKET_ROWS_SETTING))
    loaded = backfill(session, awkward_dir, HISTORY)
    payments_df = loaded.trade.payments
    rentals_df = loaded.trade.rentals
    with_duplicate_rentals = Transactions.of(payments_df, rentals_df.union(rentals_df))
    session.conf.set(HOT_ROWS_SETTING, "2")
    for transactions in (
        with_duplicate_rentals,
        Transactions.of(payments_df, rentals_df),
    ):
        with colocated(transactions, loaded.star) as layout:
            assert layout.trade is transactions and not layout.is_bucketed


def test_bucketed_joins_avoid_shuffle_with_auto_broadcast_disabled(
    bucketing, awkward_dir
):
    session = bucketing.newSession()
    session.conf.set(BUCKET_ROWS_SETTING, bucketing.conf.get(BUCKET_ROWS_SETTING))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    loaded = backfill(session, awkward_dir, HISTORY)
    with colocated(loaded.trade, loaded.star) as (transactions, star_schema, _):
        for table in core.FACTS:
            fact_df = fact_rows(table, transactions, star_schema)
            assert "Exchange hashpartitioning" not in get_physical_plan(
                fact_df, "simple"
            )
            assert (
                collect_sorted_rows(fact_df)
                == collect_sorted_rows(fact_rows(table, loaded.trade, loaded.star))
                != []
            )
