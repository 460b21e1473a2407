"""Load steps that can be run individually against a persisted warehouse.

Unlike an end-to-end load, each step publishes immediately, so readers see upstream and downstream
tables out of sync until the remaining steps have run.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from starloom.errors import InvalidLoad
from starloom.plans import facts
from starloom.plans.calendar import ensure_calendar
from starloom.plans.dimensions import DIMENSIONS, Dimension
from starloom.plans.load import Load, LoadOptions, LoadMode
from starloom.schema import core, report, staging
from starloom.schema.table import Table
from starloom.sources.base import Source
from starloom.sources.warehouse import Release, Warehouse

Step = Callable[[Load, Source], None]


def run_step(
    step_name: str, source: Source, warehouse: Warehouse, run_time: datetime
) -> Release:
    """Run one of ``STEPS`` in the warehouse's load mode and publish its tables atomically.

    Only the staging steps read the source. All other steps read from the warehouse.
    """
    if step_name not in STEPS:
        raise InvalidLoad(
            f"there is no step {step_name}; choose from {', '.join(STEPS)}"
        )
    options = LoadOptions(
        LoadMode(warehouse.latest().marks.get("mode", LoadMode.HISTORY))
    )
    load = Load(warehouse, run_time, options)
    ensure_calendar(load.draft, options.calendar)
    STEPS[step_name](load, source)
    return load.draft.publish()


def _stage_table(table: Table, load: Load, source: Source) -> None:
    load.stage_one(source, table)


def _truncate_facts(load: Load, _: Source) -> None:
    facts.clear_facts(load.draft)


def _load_dimension(dimension: Dimension, load: Load, _: Source) -> None:
    load.update_dimensions([dimension])
    load.check_dimension_keys([dimension])
    # Only upsert mode can delete dimension rows that facts still reference.
    if load.options.mode is LoadMode.UPSERT:
        load.check_foreign_keys()


def _load_facts(table: Table, load: Load, _: Source) -> None:
    load.rebuild_facts(load.find_hot_keys(), [table])
    load.check_foreign_keys([table])


def _load_mart(table: Table, load: Load, _: Source) -> None:
    load.rebuild_marts([table])


def _unqualified_name(table: Table) -> str:
    return table.name.partition(".")[2]


# Steps by phase and name, in execution order.
PHASES: dict[str, dict[str, Step]] = {
    "staged": {
        f"stage_{_unqualified_name(t)}": partial(_stage_table, t)
        for t in staging.TABLES_BY_SOURCE_NAME.values()
    },
    "cleared": {"clear_facts": _truncate_facts},
    "dimensions": {
        _unqualified_name(dim.table): partial(_load_dimension, dim)
        for dim in DIMENSIONS
    },
    "facts": {
        _unqualified_name(table): partial(_load_facts, table) for table in core.FACTS
    },
    "marts": {
        _unqualified_name(table): partial(_load_mart, table) for table in report.MARTS
    },
}
STEPS = {name: step for steps in PHASES.values() for name, step in steps.items()}
