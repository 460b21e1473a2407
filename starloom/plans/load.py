"""A warehouse load: source to staging to star schema to marts, published atomically."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import InvalidLoad
from starloom.functions.money import sum_money
from starloom.operators.calendar import Calendar
from starloom.operators.joins import IntervalBounds
from starloom.operators.unions import union_all, union_with_label
from starloom.plans import dimensions, facts, marts
from starloom.plans.calendar import (
    ensure_calendar,
    extend_calendar,
    get_transaction_dates,
)
from starloom.plans.colocation import colocated
from starloom.plans.constraints import find_foreign_key_violations, refuse
from starloom.plans.corrections import (
    STAGED_TRANSACTION_TABLES,
    correct,
    mark_consistent,
)
from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    DIMENSIONS,
    STAFF_DIMENSION,
    Dimension,
    MergeStrategy,
)
from starloom.plans.staging import StagedSource, restage, stage_changes, stage_whole
from starloom.plans.trade import Transactions
from starloom.schema import core, report, staging
from starloom.schema.table import MONEY, Table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.warehouse import Draft, Release, Warehouse

_LOOKUP_TABLES = (staging.FILM, staging.ADDRESS, staging.STORE, staging.CITY)
# Largest first, so that the small tables are written while the large writes are still running.
_FULL_REFRESH_TABLES = (staging.PAYMENT, staging.RENTAL, *_LOOKUP_TABLES)


class LoadMode(Enum):
    """How a warehouse handles dimension changes. Set by the first load and fixed afterwards."""

    # Inventory and staff are Type 2, and each fact keeps the attributes valid at its event time.
    HISTORY = "history"
    # Inventory is Type 1 and staff is rebuilt, so all facts are restated with current attributes.
    UPSERT = "upsert"

    @property
    def incremental_dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions that are extracted incrementally by watermark."""
        return DIMENSIONS if self is LoadMode.HISTORY else (INVENTORY_DIMENSION,)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        bounds: In history mode, how events exactly on a version boundary are matched. Defaults to
            the previous load's bounds, or to closed bounds in a new warehouse.
        skip_unchanged: In history mode, do not open a version for an extracted but unchanged row.
        calendar: The calendar to create if the warehouse has none.
        cover_calendar: Also extend a stored calendar to cover the dates of ``calendar``.
        extend_calendar: Add the dates that staged events need, instead of dropping those events.
        reconcile: Also read incremental tables in full, and repair changes the watermarks missed.
    """

    mode: LoadMode = LoadMode.HISTORY
    bounds: IntervalBounds | None = None
    skip_unchanged: bool = False
    calendar: Calendar = field(default_factory=Calendar)
    cover_calendar: bool = False
    extend_calendar: bool = False
    reconcile: bool = False

    def claim(self, draft: Draft) -> None:
        """Record the mode and bounds, raising ``InvalidLoad`` if the stored mode differs."""
        stored_mode = draft.marks.setdefault("mode", self.mode.value)
        if stored_mode != self.mode.value:
            raise InvalidLoad(
                f"{draft.root} is loaded in {stored_mode} mode, not {self.mode.value}"
            )
        draft.marks[facts.BOUNDS_MARKER] = (
            self.bounds or facts.get_stored_bounds(draft)
        ).value


def run_load(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    options: LoadOptions | None = None,
    skipped: Collection[Dimension] = (),
) -> Release:
    """Load the warehouse from the source and return the published release.

    ``run_time`` becomes the next load's watermark, so capture it before reading the source. A
    ``skipped`` dimension and its watermark are left unchanged. On any failure, including a
    constraint violation, nothing is published and the call can safely be retried.
    """
    load = Load(warehouse, run_time, options or LoadOptions(), skipped)
    load.stage(source)
    run_concurrently = partial(run_together, warehouse.spark)
    _, trade = run_concurrently([load.update_dimensions, load.find_hot_keys])
    run_concurrently([partial(load.rebuild_facts, trade), load.check_dimension_keys])
    run_concurrently([load.rebuild_marts, load.check_foreign_keys])
    mark_consistent(load.draft)
    return load.draft.publish()


def run_incremental_load(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    options: LoadOptions | None = None,
    skipped: Collection[Dimension] = (),
) -> Release:
    """Like ``run_load`` in history mode, but update facts and marts instead of rebuilding them.

    The published rows match those of a full load. Retained facts keep their surrogate keys, and
    month partitions with no removed facts keep their files. Only a full load can change the bounds.
    """
    options = options or LoadOptions()
    stored_bounds = warehouse.latest().marks.get(facts.BOUNDS_MARKER)
    if options.mode is not LoadMode.HISTORY:
        raise InvalidLoad("only a history warehouse can be loaded incrementally")
    if options.bounds and stored_bounds not in (None, options.bounds.value):
        raise InvalidLoad(
            f"{warehouse.root} has {stored_bounds} bounds; a whole load can change them"
        )

    load = Load(warehouse, run_time, options, skipped)
    draft = load.draft
    baseline = load.draft.as_of_now()
    run_concurrently = partial(run_together, warehouse.spark)
    restage_jobs = [
        partial(restage, draft, source, table, "rental_id")
        for table in STAGED_TRANSACTION_TABLES
    ]
    _, *changed_dfs = run_concurrently(
        [partial(load.load_dimensions, source), *restage_jobs]
    )
    load.widen_calendar()
    run_concurrently(
        [
            load.check_dimension_keys,
            partial(correct, draft, baseline, union_all(changed_dfs)),
        ]
    )
    return draft.publish()


def prepare_warehouse(draft: Draft, options: LoadOptions) -> None:
    """Validate the load mode, record it with the bounds, and create any missing tables."""
    options.claim(draft)
    tables = [*_FULL_REFRESH_TABLES, staging.LOAD_LOG, *core.FACTS, *report.MARTS]
    for policy in _policies(options):
        tables += [policy.staged, policy.stored]
    for table in tables:
        if not draft.has(table):
            draft.reset(table)


class Load:
    """The steps of one load. Each reads and writes only ``draft``, which is hidden from readers."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        options: LoadOptions,
        skipped: Collection[Dimension] = (),
    ):
        self.draft = warehouse.draft()
        self.run_time = run_time
        self.options = options
        self._policies = [p for p in _policies(options) if p.dimension not in skipped]
        prepare_warehouse(self.draft, options)

    def stage(
        self, source: Source, whole: Iterable[Table] = _FULL_REFRESH_TABLES
    ) -> None:
        """Overwrite the staging tables, log the load and create the calendar if it is missing."""
        incremental_tables = [
            policy.staged for policy in self._policies if policy.by_watermark
        ]
        rebuild_tables = [
            policy.staged for policy in self._policies if not policy.by_watermark
        ]
        jobs = [
            partial(stage_whole, self.draft, source, [*whole, *rebuild_tables]),
            partial(
                stage_changes, self.draft, source, incremental_tables, self.run_time
            ),
            partial(ensure_calendar, self.draft, self.options.calendar),
        ]
        for policy in self._policies:
            if policy.compared:
                source_df = source.read(policy.dimension.origin)
                jobs.append(partial(self.draft.replace, policy.compared, source_df))
        self._together(*jobs)

    def stage_one(self, source: Source, table: Table) -> None:
        """Overwrite one staging table, and log the load if the table is extracted by watermark."""
        policy = next((p for p in self._policies if p.staged.name == table.name), None)
        if policy and policy.by_watermark:
            stage_changes(self.draft, source, [policy.staged], self.run_time)
        else:
            stage_whole(self.draft, source, [policy.staged if policy else table])

    def update_dimensions(self, selected: Collection[Dimension] = DIMENSIONS) -> None:
        """Update the selected dimensions and the calendar from staging."""
        self._together(partial(self._merge_dimensions, selected), self.widen_calendar)

    def load_dimensions(self, source: Source) -> None:
        """Stage and merge inventory and staff, which do not depend on payments or rentals."""
        self.stage(source, whole=_LOOKUP_TABLES)
        self._merge_dimensions(DIMENSIONS)

    def widen_calendar(self) -> None:
        """Extend the calendar as configured. Payments and rentals must already be staged."""
        date_dfs = (
            [get_transaction_dates(StagedSource(self.draft))]
            if self.options.extend_calendar
            else []
        )
        if self.options.cover_calendar:
            date_dfs.append(self.options.calendar.days(self.draft.spark))
        if date_dfs:
            extend_calendar(self.draft, union_all(date_dfs))

    def find_hot_keys(self) -> Transactions:
        """Return the staged payments and rentals with their hot keys."""
        return Transactions.read(StagedSource(self.draft))

    def rebuild_facts(
        self, trade: Transactions, tables: Iterable[Table] = core.FACTS
    ) -> None:
        """Rebuild and overwrite the fact tables."""
        with colocated(trade, facts.StarSchema.of(self.draft)) as layout:
            build_rows = partial(facts.fact_rows, trade=layout.trade, star=layout.star)
            self._replace(tables, build_rows, rebalance=not layout.is_bucketed)

    def rebuild_marts(self, tables: Iterable[Table] = report.MARTS) -> None:
        """Rebuild the marts from the payment facts."""
        payment_facts_df = self.draft.read(core.FACT_PAYMENT)
        star = facts.StarSchema.of(self.draft)
        self._replace(
            tables, lambda table: marts.build_mart(table, payment_facts_df, star)
        )

    def check_dimension_keys(
        self, selected: Collection[Dimension] = DIMENSIONS
    ) -> None:
        """Raise ``ConstraintViolation`` if a dimension has duplicate keys."""
        refuse(
            dimensions.find_key_violations(self.draft, dimension)
            for dimension in selected
        )

    def check_foreign_keys(self, tables: Iterable[Table] = core.FACTS) -> None:
        """Raise ``ConstraintViolation`` if a fact references a missing dimension row."""
        refuse(find_foreign_key_violations(self.draft, table) for table in tables)

    def _merge_dimensions(self, selected: Collection[Dimension]) -> None:
        draft = self.draft
        staged_source = StagedSource(self.draft)

        def merge(policy: _DimensionPolicy) -> None:
            policy.maintain(draft, policy.dimension, staged_source)
            if policy.compared:
                source_df = draft.read(policy.compared)
                dimensions.reconcile(
                    draft, policy.dimension, staged_source, source_df, self.run_time
                )

        self._together(
            *(partial(merge, p) for p in self._policies if p.dimension in selected)
        )

    def _replace(
        self,
        tables: Iterable[Table],
        build_rows: Callable[[Table], DataFrame],
        rebalance: bool = True,
    ) -> None:
        def overwrite_table(table: Table) -> None:
            self.draft.replace(table, build_rows(table), rebalance)

        self._together(*(partial(overwrite_table, table) for table in tables))

    def _together(self, *jobs: Callable[[], object]) -> None:
        run_together(self.draft.spark, jobs)


def compute_control_totals(release: Release, tables: Iterable[Table]) -> DataFrame:
    """Return each table's ``row_count`` and the sum of its ``amount`` column, if it has one."""

    def compute_totals(df: DataFrame) -> DataFrame:
        amount = (
            sum_money("amount") if "amount" in df.columns else F.lit(None).cast(MONEY)
        )
        return df.agg(F.count("*").alias("row_count"), amount.alias("amount"))

    return union_with_label(
        "table_name", {t.name: compute_totals(release.read(t)) for t in tables}
    )


@dataclass(frozen=True)
class _DimensionPolicy:
    """How one dimension is staged, stored and updated.

    Attributes:
        compared: The staging table for the full source extract, if reconciliation is enabled.
    """

    dimension: Dimension
    staged: Table
    stored: Table
    maintain: MergeStrategy
    by_watermark: bool
    compared: Table | None = None


def _policies(options: LoadOptions) -> list[_DimensionPolicy]:
    def build_merge_policy(
        dimension: Dimension, target_table: Table, merge: MergeStrategy
    ) -> _DimensionPolicy:
        staging_table = dimension.staged
        reconciliation_table = (
            staging_table.named(f"{staging_table.name}_whole")
            if options.reconcile
            else None
        )
        return _DimensionPolicy(
            dimension,
            staging_table,
            target_table,
            merge,
            by_watermark=True,
            compared=reconciliation_table,
        )

    if options.mode is LoadMode.HISTORY:
        merge = partial(dimensions.merge_type2, skip_unchanged=options.skip_unchanged)
        return [
            build_merge_policy(dim, core.as_type2(dim.table), merge)
            for dim in DIMENSIONS
        ]
    staff_policy = _DimensionPolicy(
        STAFF_DIMENSION,
        staging.STAFF_FULL_LOAD,
        STAFF_DIMENSION.table,
        dimensions.rebuild,
        by_watermark=False,
    )
    return [
        build_merge_policy(
            INVENTORY_DIMENSION,
            core.as_type1(INVENTORY_DIMENSION.table),
            dimensions.merge_type1,
        ),
        staff_policy,
    ]
