"""Incremental correction of a history warehouse's facts and marts, avoiding a full rebuild.

The unit of work is a rental with all its payments. It is affected if any of those rows is inserted,
updated or deleted, or if the validity interval of a related inventory or staff version changes.
Facts for the affected rentals are recomputed and compared with the stored ones. Only the difference
is written, and only the month partitions with deleted facts are rewritten.
"""

import hashlib
import json
from collections.abc import Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import sum_money
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.skew import HotKeys, salted_join
from starloom.operators.unions import union_all
from starloom.plans.colocation import FactInputLayout, colocated
from starloom.plans.constraints import find_foreign_key_violations, refuse
from starloom.plans.dimensions import INVENTORY_DIMENSION, STAFF_DIMENSION, Dimension
from starloom.plans.facts import BOUNDS_MARKER, StarSchema, fact_rows
from starloom.plans.marts import build_mart
from starloom.plans.trade import Transactions
from starloom.schema import audit, core, report, staging
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Release

STAGED_TRANSACTION_TABLES = (staging.PAYMENT_BY_RENTAL, staging.RENTAL_BY_ID)

_CONSISTENCY_MARKER = "consistent"
_DIMENSION_TABLES = (core.DIM_INVENTORY, core.DIM_STAFF)
# Duplicate facts are generated in chunks of this size, to spread large counts across tasks.
_REPLICATION_CHUNK_SIZE = 65_536
# Up to this many duplicates are generated by the task that reads the row, without a shuffle.
_SMALL_REPLICATION_THRESHOLD = 4


def mark_consistent(draft: Draft) -> None:
    """Record that facts and marts are consistent with the current staged events and dimensions.

    A later job that changes only some of these tables implicitly invalidates the marker.
    """
    draft.marks[_CONSISTENCY_MARKER] = _fingerprint(draft)


def correct(draft: Draft, before: Release, changed_rentals: DataFrame) -> None:
    """Reconcile both fact tables and both marts with the draft's staged events and dimensions.

    ``changed_rentals`` has the ``rental_id`` of every rental or payment row that differs from
    ``before``. All rentals are reprocessed if ``before`` was inconsistent or the calendar has grown.
    """
    star = StarSchema.of(draft)
    run_concurrently = partial(run_together, draft.spark)
    for table in core.FACTS:
        draft.reset(audit.fact_changes_table(table))
    was_consistent = before.marks.get(_CONSISTENCY_MARKER) == _fingerprint(before)
    if was_consistent and not _any_table_changed(draft, before, core.DIM_DATE):
        if not _any_table_changed(
            draft, before, *STAGED_TRANSACTION_TABLES, *_DIMENSION_TABLES
        ):
            return
        with ExitStack() as stack:
            affected_rentals = _find_affected_rentals(
                draft, before, changed_rentals, stack
            )
            _correct_facts_for_rentals(
                draft, star, stack.enter_context(materialized(affected_rentals)), stack
            )
        update_mart = _correct_mart
    else:
        _correct_all_facts(draft, star)
        update_mart = _rebuild_mart

    # Rows are never deleted from a Type 2 dimension, so existing facts need no revalidation.
    fk_violations = (
        find_foreign_key_violations(draft, t, draft.read_beyond(before, t))
        for t in core.FACTS
    )
    run_concurrently(
        [
            partial(refuse, fk_violations),
            *(partial(update_mart, draft, t) for t in report.MARTS),
        ]
    )
    mark_consistent(draft)


def _find_affected_rentals(
    draft: Draft, before: Release, changed_rentals: DataFrame, stack: ExitStack
) -> DataFrame:
    affected_dfs = [changed_rentals]
    if _any_table_changed(draft, before, *_DIMENSION_TABLES):
        transactions = Transactions.of(*map(draft.read, STAGED_TRANSACTION_TABLES))
        changed_intervals = (
            _find_changed_intervals(draft, before, dim)
            for dim in (INVENTORY_DIMENSION, STAFF_DIMENSION)
        )
        inventory_changes, staff_changes = _materialize_to_scratch(
            draft, changed_intervals, stack
        )
        jobs = [
            partial(BatchKeyRanges.of, inventory_changes, "inventory_id"),
            partial(BatchKeyRanges.of, staff_changes, "staff_id"),
        ]
        inventory_ranges, staff_ranges = run_together(draft.spark, jobs)
        # A rental may be paid at any time, so include all rentals of a changed inventory item.
        rentals = inventory_ranges.narrow(transactions.rentals)
        affected_dfs.append(
            transactions.hot.join(
                rentals, inventory_changes, "inventory_id", "left_semi"
            )
        )
        for events, time_column in (
            (transactions.payments, "payment_date"),
            (transactions.rentals, "rental_date"),
        ):
            candidates = staff_ranges.narrow(events)
            in_interval = F.expr(f"{time_column} BETWEEN since AND until")
            affected_dfs.append(
                transactions.hot.join(
                    candidates, staff_changes, "staff_id", "left_semi", in_interval
                )
            )
    return union_all(df.select("rental_id") for df in affected_dfs).distinct()


def _find_changed_intervals(
    draft: Draft, before: Release, dimension: Dimension
) -> DataFrame:
    """Find the time intervals in which validity changed because a version was added or closed."""
    table = dimension.table
    previous_versions = before.read_beyond(draft, table).selectExpr(
        table.key, "effective_date_to AS ended"
    )
    compared = draft.read_beyond(before, table).join(
        previous_versions, table.key, "left"
    )
    return compared.filter("NOT ended <=> effective_date_to").selectExpr(
        dimension.natural_key,
        "if(ended IS NULL, effective_date_from, least(ended, effective_date_to)) AS since",
        "greatest(ended, effective_date_to) AS until",
    )


def _correct_all_facts(draft: Draft, star: StarSchema) -> None:
    transactions = Transactions.of(*map(draft.read, STAGED_TRANSACTION_TABLES))

    def update_fact_table(table: Table, layout: FactInputLayout) -> None:
        if draft.folders(table):
            _correct_facts(draft, table, draft.read(table), layout)
        else:
            facts = fact_rows(table, layout.trade, layout.star)
            draft.replace(table, facts, rebalance=not layout.is_bucketed)

    with colocated(transactions, star) as layout:
        run_together(
            draft.spark,
            [partial(update_fact_table, table, layout) for table in core.FACTS],
        )


def _correct_facts_for_rentals(
    draft: Draft, star: StarSchema, affected_rentals: DataFrame, stack: ExitStack
) -> None:
    key_ranges = BatchKeyRanges.of(affected_rentals, "rental_id")
    run_concurrently = partial(run_together, draft.spark)

    def filter_affected(df: DataFrame) -> DataFrame:
        candidates = key_ranges.narrow(df)
        return (
            candidates
            if key_ranges.is_exact
            else salted_join(candidates, affected_rentals, "rental_id", "left_semi")
        )

    events = [
        filter_affected(draft.read(table, key_ranges.ranges))
        for table in STAGED_TRANSACTION_TABLES
    ]
    if not key_ranges.is_exact:
        # The events are read several times, so materialize them to avoid repeating the shuffle.
        events = _materialize_to_scratch(draft, events, stack)
    transactions, star = run_concurrently(
        [partial(Transactions.of, *events), partial(star.narrowed, *events)]
    )
    with colocated(transactions, star) as layout:
        run_concurrently(
            partial(
                _correct_facts, draft, table, filter_affected(draft.read(table)), layout
            )
            for table in core.FACTS
        )


def _materialize_to_scratch(
    draft: Draft, dfs: Iterable[DataFrame], stack: ExitStack
) -> list[DataFrame]:
    writes = [partial(stack.enter_context, materialized(df)) for df in dfs]
    return run_together(draft.spark, writes)


def _correct_facts(
    draft: Draft, table: Table, existing_facts: DataFrame, layout: FactInputLayout
) -> None:
    """Replace the ``existing_facts`` of a set of rentals with facts recomputed from their events."""
    target_facts = fact_rows(table, layout.trade, layout.star)
    columns = target_facts.columns
    combined = existing_facts.select(*columns, F.lit(False).alias("is_wanted")).union(
        target_facts.select(*columns, F.lit(True))
    )
    row_counts = combined.groupBy(columns).agg(
        F.expr("count_if(NOT is_wanted) AS rows_before"),
        F.expr("count_if(is_wanted) rows_after"),
    )
    changes = draft.replace(
        audit.fact_changes_table(table), row_counts.filter("rows_before != rows_after")
    )

    draft.arrange(table)
    deletions = changes.filter("rows_after < rows_before")
    if months := [
        row[0] for row in deletions.selectExpr(table.partition_by).distinct().collect()
    ]:
        # Only facts of rentals with deletions go through the join. The rest are copied unchanged.
        candidates, unaffected = BatchKeyRanges.of(deletions, "rental_id").split(
            draft.read(table, months)
        )
        deleted_facts = deletions.select("rental_id", F.struct(*columns).alias("gone"))
        is_deleted = F.struct(*columns) == F.col("gone")
        retained = HotKeys.find(candidates, "rental_id").join(
            candidates, deleted_facts, "rental_id", "left_anti", is_deleted
        )
        month = F.expr(table.partition_by)
        retained = (
            retained.withColumn("_month", month)
            .hint("rebalance", "_month")
            .drop("_month")
        )
        draft.replace_partitions(
            table, unaffected.unionByName(retained), months, rebalance=False
        )
    # Duplicates are indistinguishable, so if their count drops, delete all and reinsert rows_after.
    insert_count_expr = (
        "if(rows_after < rows_before, rows_after, rows_after - rows_before)"
    )
    draft.append(table, _replicate_rows(changes, insert_count_expr).select(columns))


def _replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    chunk_starts = F.expr(
        f"explode(sequence(1L, {count_expr}, {_REPLICATION_CHUNK_SIZE}L))"
    )
    chunks = df.filter(f"{count_expr} > 0").withColumn("start", chunk_starts)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_numbers = F.expr(
        f"explode(sequence(start, least(start + {_REPLICATION_CHUNK_SIZE - 1}, {count_expr})))"
    )
    large_chunks = chunks.filter(
        f"{count_expr} > {_SMALL_REPLICATION_THRESHOLD}"
    ).repartition(num_partitions, "rental_id", "start")
    return (
        chunks.filter(f"{count_expr} <= {_SMALL_REPLICATION_THRESHOLD}")
        .union(large_chunks)
        .withColumn("copy_no", copy_numbers)
    )


def _correct_mart(draft: Draft, table: Table) -> None:
    changes = draft.read(audit.PAYMENT_FACT_CHANGES)
    amount_deltas = changes.withColumn(
        "amount", F.expr("amount * (rows_after - rows_before)")
    )
    group_columns = [name for name in table.columns if name != "amount"]
    star = StarSchema.of(draft)
    combined = draft.read(table).unionByName(build_mart(table, amount_deltas, star))
    totals = draft.replace(
        table, combined.groupBy(group_columns).agg(sum_money("amount").alias("amount"))
    )

    # A group that sums to zero after deletions may be empty. Only a rebuild from facts can tell.
    groups_with_deletions = build_mart(table, changes.filter("rows_after = 0"), star)
    if (
        not totals.filter("amount = 0")
        .join(groups_with_deletions, group_columns, "left_semi")
        .isEmpty()
    ):
        _rebuild_mart(draft, table)


def _rebuild_mart(draft: Draft, table: Table) -> None:
    draft.replace(
        table, build_mart(table, draft.read(core.FACT_PAYMENT), StarSchema.of(draft))
    )


def _any_table_changed(draft: Draft, before: Release, *tables: Table) -> bool:
    return any(draft.folders(table) != before.folders(table) for table in tables)


def _fingerprint(release: Release) -> str:
    tables = (
        *STAGED_TRANSACTION_TABLES,
        *_DIMENSION_TABLES,
        core.DIM_DATE,
        *core.FACTS,
        *report.MARTS,
    )
    state = [release.marks.get(BOUNDS_MARKER), *map(release.folders, tables)]
    return hashlib.sha256(json.dumps(state).encode()).hexdigest()
