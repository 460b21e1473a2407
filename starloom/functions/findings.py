"""Expressions that convert check conditions into rows of audit findings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Emit a row with the name of each true condition, or no rows if none is true."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.explode(F.array_remove(F.array(*names), ""))
