"""Tests for filtering tables with bitmap key sets."""

from starloom.operators.bitmaps import BitmapKeySet
from starloom.plans.constraints import find_foreign_key_violations
from starloom.schema.table import ID, Table
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan


def test_bitmap_key_set_membership_is_exact(spark):
    included_ids = [-(2**63), -257, -1, 0, 63, 64, 255, 2**63 - 1]
    excluded_ids = [-256, -2, 1, 127, 256, 2**40]
    key_set = BitmapKeySet.of(
        create_literal_df(spark, zip([None, 0, *included_ids]), {"id": ID}), "id"
    )
    df = create_literal_df(spark, zip([None, *included_ids, *excluded_ids]), {"id": ID})
    assert collect_sorted_rows(key_set.join(df, "left_semi")) == list(zip(included_ids))
    assert collect_sorted_rows(key_set.join(df, "left_anti")) == list(
        zip([None, *excluded_ids])
    )


def test_valid_foreign_keys_are_filtered_out_before_shuffle(spark, warehouse):
    parents = {name: Table(f"test.{name}", {"id": ID}, key="id") for name in "ab"}
    child = Table(
        "test.child", {"a": ID, "b": ID}, nullable=("b",), foreign_keys=parents
    )
    draft = warehouse.draft()
    for name, keys in {"a": [-5, 1, 3], "b": [0, 2]}.items():
        draft.replace(parents[name], create_literal_df(spark, zip(keys), {"id": ID}))
    rows = [(1, 2), (-5, None), (2, 1), (2, 0), (4, -1), (2**63 - 1, 2)]
    draft.replace(child, create_literal_df(spark, rows, child.columns))
    violations_df = find_foreign_key_violations(draft, child)
    assert (
        "LeftAnti"
        in get_physical_plan(violations_df, "simple").partition("partial_count")[2]
    )
    expected = [
        ("a", 2, 2),
        ("a", 4, 1),
        ("a", 2**63 - 1, 1),
        ("b", -1, 1),
        ("b", 1, 1),
    ]
    assert (
        collect_sorted_rows(violations_df, "column_name", "key_value", "row_count")
        == expected
    )
