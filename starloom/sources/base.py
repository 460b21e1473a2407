"""The interface that loads use to read from a source system."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.times import changed_since, instant
from starloom.schema.table import Table


class Source(ABC):
    """Base class for reading source tables as DataFrames."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table with its declared columns."""

    def read_changes(self, table: Table, watermark: datetime) -> DataFrame:
        """Read the rows updated or soft-deleted at or after the watermark."""
        return self.read(table).filter(changed_since(instant(watermark)))


@dataclass(frozen=True)
class PatchedSource(Source):
    """A source that overrides selected tables, by name, with the given DataFrames."""

    base: Source
    tables: Mapping[str, DataFrame]

    def read(self, table: Table) -> DataFrame:
        """Return the override for ``table``, falling back to the base source."""
        if table.name in self.tables:
            return table.conform(self.tables[table.name])
        return self.base.read(table)
