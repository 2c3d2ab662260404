"""Helpers for running Python code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import saldo
from saldo.scratch import create_application_folder
from saldo.sources.storage import Storage

# Vectorized code needs tens of bytes of memory per byte of text, so text is processed in slices.
_SLICE_BYTES = 1 << 20
# A worker holds several copies of a batch and its result; Spark's default limit suits numeric data.
_BATCH_BYTES = 4 * _SLICE_BYTES
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def make_text_udf(
    spark: SparkSession, func: Callable[[list], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of strings or bytes to one value each.

    Nulls are passed as empty values. The UDF is marked non-deterministic only to stop the optimizer
    from re-evaluating it for each reference.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_slices(texts)])

    apply.__name__ = func.__name__
    prepare_workers(spark)
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` after making this library available to the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer key and call ``func(table, starts)`` on batches of complete groups.

    ``starts`` holds the index of each group's first row. Groups are batched because per-call
    overhead would dominate for small groups. The caller must ensure that group sizes are bounded.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            key_changes = [np.diff(table[name].to_numpy()) != 0 for name in key]
            starts = np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])
            pending = table[starts[-1] :].to_batches()
            if len(starts) > 1:
                yield from func(table[: starts[-1]], starts[:-1])
        if pending:
            yield from func(pa.Table.from_batches(pending), np.zeros(1, np.int64))

    return map_batches(df.repartition(*key).sortWithinPartitions(*key), apply, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Split a batch into chunks of about a megabyte, yielding each chunk's row slice and texts.

    Individual texts are never split. Spark strings may contain invalid UTF-8 bytes, which are
    replaced with U+FFFD.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield slice(start, end), _values(texts[start:end])


def _values(texts: pa.Array) -> list[str]:
    try:
        return texts.to_pylist()
    except UnicodeDecodeError:
        return [
            raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless it is already set."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_dir = Path(saldo.__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{create_application_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            Storage(spark, path).create(path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)
