"""Helpers for running this package's Python code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starloom.sources.files import Folder
from starloom.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Vectorized code needs tens of bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 20
# Several copies of each Arrow batch are held off-heap, so stay well below Spark's 64 MB default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_ship_lock = Lock()
_shipped_to: set[str] = set()

# Values cached across tasks in this Python worker, and the keys used by the current task.
_worker_cache: dict[Hashable, Any] = {}
_active_cache_keys: set[Hashable] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that needs this library on the executors."""
    prepare_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(apply, schema)


def get_or_create_cached[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Get or create a value that stays cached in the worker while consecutive tasks use it."""
    if key not in _worker_cache:
        _worker_cache[key] = factory()
        return_free_memory()
    _active_cache_keys.add(key)
    return _worker_cache[key]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert DDL to an Arrow schema. Needs a session, so call on the driver and pass to tasks."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str | None]], list], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes texts to ``func`` a few megabytes at a time."""
    prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice].to_pylist()), arrow_type)
            for row_slice in iter_bounded_slices(texts)
        ]
        _release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on it.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a few megabytes of ``text``."""
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            yield batch[row_slice]


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Return contiguous row slices of bounded byte size, not counting each slice's first text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id not in _shipped_to:
            staging_dir = new_scratch_path(spark, "code")
            zip_name = f"starloom-{app_id}.zip"
            Folder(spark, staging_dir).create(zip_name, _zip_library())
            spark.sparkContext.addPyFile(f"{staging_dir}/{zip_name}")
            _shipped_to.add(app_id)


def return_free_memory() -> None:
    """Release unused memory from Arrow's memory pools back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _release_memory() -> None:
    """Evict unused cache entries and free memory so reused workers do not stay at peak usage."""
    for key in _worker_cache.keys() - _active_cache_keys:
        del _worker_cache[key]
    _active_cache_keys.clear()
    return_free_memory()


@cache
def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
