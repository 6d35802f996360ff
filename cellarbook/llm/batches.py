"""Helpers for running NumPy kernels over a text column in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellarbook.files import Folder
from cellarbook.session import new_scratch_path

Kernel = Callable[[pa.Array], pa.Array]

# Target input size per kernel call, plus one value of any length. A kernel may need 50x this in memory.
CHUNK_BYTES = 2 * 2**20


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def chunked_udf(
    spark: SparkSession, kernel: Kernel, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to the `chunk_slices` of each batch and streams the results.

    Nested UDFs run in the same Python worker, so intermediate results never reach the JVM.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(batch):
                yield kernel(batch[row_slice])

    ship_package(spark.sparkContext)
    return F.arrow_udf(apply_in_chunks, return_type)


def chunk_slices(values: pa.Array) -> list[slice]:
    """Return consecutive row slices of about `CHUNK_BYTES` for strings or id lists. Other types are not split."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    elif pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    else:
        sizes = np.zeros(len(values), np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(values)])
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets: each start, followed by the final end."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def ship_package(context: SparkContext) -> None:
    """Ship this package to the executors once per context, so it does not need to be installed there."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder, _, name = f"{new_scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    Folder(spark, folder).create_file(name, buffer.getvalue())
    context.addPyFile(f"{folder}/{name}")
