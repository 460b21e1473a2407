"""Helpers for writing small source tables and querying them with DuckDB."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schema import source
from starloom.schema.table import Table

SOURCE_TABLES = (
    *source.LOADED_TABLES,
    source.INVENTORY_SNAPSHOT,
    source.STAFF_SNAPSHOT,
    source.INVENTORY_EDIT,
    source.LOAD_LOG,
)

# Maps each source type to its Arrow type and the default for required columns that a test omits.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "smallint": (pa.int16(), 3),
    "string": (pa.string(), "x"),
    "decimal(4,2)": (pa.decimal128(4, 2), Decimal("0.99")),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal("1.00")),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2022, 7, 1)),
    "array<string>": (pa.list_(pa.string()), []),
}


def as_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the given table's schema.

    Omitted columns are set to null if nullable, and to a default value otherwise.
    """
    defaults = {name: _TYPES[table.columns[name]][1] for name in table.required}
    schema = pa.schema(
        [(name, _TYPES[dtype][0]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist([{**defaults, **row} for row in rows], schema)


def write_source(source_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every source table as Parquet. Tables with no rows supplied are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            as_arrow(table, rows_by_table.pop(table.name, [])),
            source_dir / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(source_dir)


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(source_dir) / f"{table.name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{file_pattern}'")
    return connection
