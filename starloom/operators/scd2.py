"""SCD Type 2 dimensions: one row per version of a member, with its validity interval.

Each delta row can close the active version, open a new version, or both:

======  =======  ===========================  ==================================================
key     row      active version, if any       new version, if the lookup succeeds
======  =======  ===========================  ==================================================
new     live                                  from ``BEGINNING_OF_TIME`` to ``END_OF_TIME``
new     deleted                               from ``BEGINNING_OF_TIME`` to ``deleted``, active
known   live     closed at ``last_update``    from ``last_update`` to ``END_OF_TIME``
known   deleted  closed at ``deleted``        none
======  =======  ===========================  ==================================================

A version is therefore always closed by the next delta row for its key. This lets a single window
process the deltas of any number of loads, with the same result as merging them sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import BEGINNING_OF_TIME, END_OF_TIME, instant
from starloom.operators.keys import with_deterministic_keys
from starloom.operators.scd import DimensionSpec

_CHANGE_TIME = "coalesce(deleted, last_update)"


def merge(
    dimension: DataFrame,
    deltas: DataFrame,
    spec: DimensionSpec,
    highest_key: int,
    inactive_versions: DataFrame | None = None,
) -> DataFrame:
    """Merge the deltas of one or more loads into the dimension, preserving existing surrogate keys.

    ``inactive_versions`` may be passed separately, in which case they are read but not returned.
    """
    new_versions = with_deterministic_keys(
        build_new_versions(
            (
                dimension
                if inactive_versions is None
                else dimension.unionByName(inactive_versions)
            ),
            deltas,
            spec,
        ),
        spec.surrogate_key,
        [spec.natural_key, "version_no"],
        highest_key,
    )
    return close_versions(dimension, deltas, spec).unionByName(new_versions)


def classify_deltas(
    dimension: DataFrame, deltas: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply the lookup to the delta rows and classify each by its effect on the dimension.

    Adds the flags ``is_new_key``, ``opens_version`` and ``closes_version``, the key's running
    ``version_no``, and ``next_change``, the timestamp of the key's next delta row, if any.
    """
    key = spec.natural_key
    existing_keys = (
        dimension.join(deltas, key, "left_semi")
        .groupBy(key)
        .agg(
            F.max("version_no").alias("_versions"),
            F.bool_or("is_active").alias("_active"),
        )
    )
    # A key stays new until the lookup resolves one of its rows. A row closes a version if the
    # previous row opened one, or if it is the key's first row and a stored version is active.
    key_window = Window.partitionBy(key).orderBy("load_no")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spec.look_up(deltas)
        .join(existing_keys, key, "left")
        .withColumn("_resolved_before", F.count_if("resolved").over(preceding_window))
        .withColumn("is_new_key", F.expr("_versions IS NULL AND _resolved_before = 0"))
        .withColumn(
            "opens_version", F.expr("resolved AND (is_new_key OR deleted IS NULL)")
        )
        .withColumns(
            {
                "closes_version": F.coalesce(
                    F.lag("opens_version").over(key_window), "_active", F.lit(False)
                ),
                "_opened": F.count_if("opens_version").over(cumulative_window),
                "next_change": F.lead(F.expr(_CHANGE_TIME)).over(key_window),
            }
        )
        .withColumn("version_no", F.expr("int(coalesce(_versions, 0) + _opened)"))
        .drop("_versions", "_active", "_resolved_before", "_opened")
    )


def build_new_versions(
    dimension: DataFrame, deltas: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Build the versions opened by the deltas, without assigning surrogate keys."""
    effective_from = F.when(F.col("is_new_key"), instant(BEGINNING_OF_TIME)).otherwise(
        F.col("last_update")
    )
    opening_deltas = classify_deltas(dimension, deltas, spec).filter("opens_version")
    return opening_deltas.select(
        spec.natural_key,
        *spec.attributes,
        "version_no",
        effective_from.alias("effective_date_from"),
        F.coalesce("next_change", "deleted", instant(END_OF_TIME)).alias(
            "effective_date_to"
        ),
        F.isnull("next_change").alias("is_active"),
    )


def close_versions(
    dimension: DataFrame, deltas: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the stored versions, closing each active one at the first delta row for its key."""
    key = spec.natural_key
    end_times = deltas.groupBy(key).agg(
        F.expr(f"min_by({_CHANGE_TIME}, load_no) AS _ends_at")
    )
    updated = dimension.join(end_times, key, "left").withColumns(
        {
            "effective_date_to": F.expr(
                "if(is_active AND _ends_at IS NOT NULL, _ends_at, effective_date_to)"
            ),
            "is_active": F.expr("is_active AND _ends_at IS NULL"),
        }
    )
    return updated.select(dimension.columns)


def get_open_versions(dimension: DataFrame) -> DataFrame:
    """Return the active, open-ended versions, which represent the members that currently exist."""
    return dimension.filter("is_active").filter(
        F.col("effective_date_to") == instant(END_OF_TIME)
    )
