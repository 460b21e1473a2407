"""The ``Table`` definition class and schema helpers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

ID = "bigint"
MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"

# An ID range spans 2^18 consecutive IDs. Range numbers wrap to limit partitions for sparse IDs.
RANGE_BITS = 18
_NUM_RANGES = 4096


def build_id_range_expr(column: str) -> str:
    """Build a SQL expression that maps an ID column to its range number."""
    return f"int(pmod(shiftright(bigint(`{column}`), {RANGE_BITS}), {_NUM_RANGES}))"


@dataclass(frozen=True)
class Table:
    """A table's schema and the constraints that its rows are expected to meet.

    Attributes:
        columns: Ordered mapping of column name to Spark SQL type.
        nullable: The columns that may be null. All others are required.
        key: The integer primary key column.
        generates_key: Whether to generate a unique key for rows written without one.
        foreign_keys: Mapping of foreign key column to the table it references.
        partition_by: An integer SQL expression. Rows are stored in one directory per value, so
            individual partitions can be overwritten without touching the rest.
        notes_ranges: Whether to record the ID ranges of the keys during writes.
        natural_key: A dimension's source system key, used to partition it by ID range.
    """

    name: str
    columns: Mapping[str, str]
    nullable: tuple[str, ...] = ()
    key: str | None = None
    generates_key: bool = False
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partition_by: str | None = None
    notes_ranges: bool = False
    natural_key: str | None = None

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [name for name in self.columns if name not in self.nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def named(self, name: str) -> Table:
        """Return a copy with a different table name."""
        return replace(self, name=name)

    def by_range_of(self, column: str) -> Table:
        """Return a copy partitioned by the ID range of ``column``."""
        return replace(self, partition_by=build_id_range_expr(column))

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with required columns added or existing column types replaced."""
        return replace(self, columns={**self.columns, **columns})

    def with_nullable_column(self, name: str, dtype: str) -> Table:
        """Return a copy with a nullable column added."""
        return replace(
            self.with_columns(**{name: dtype}), nullable=(*self.nullable, name)
        )

    def without(self, *names: str) -> Table:
        """Return a copy with the given columns dropped."""
        return replace(
            self,
            columns={
                name: dtype for name, dtype in self.columns.items() if name not in names
            },
            nullable=tuple(name for name in self.nullable if name not in names),
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
