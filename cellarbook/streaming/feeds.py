"""Read stored tables as streaming file sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cellarbook.files import Folder
from cellarbook.session import new_scratch_path

_REPLAY_TRIGGERS = 3
_MIN_REPLAY_FILE_BYTES = 2**18


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream with an explicit schema."""
    if Folder(spark, path).is_file():
        # Spark only streams folders and globs, so rewrite the path as a glob matching just this file.
        path = f"{path[:-1]}{{{path[-1]}}}"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    ).parquet(path)


def replay(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Replay a full stored table as several micro-batches, to test a job on historical data.

    The table is streamed in place. If it has too few files, it is first split into more at a scratch path.
    """
    reader = spark.read.schema(schema)
    df = reader.parquet(path)
    if len(df.inputFiles()) < _REPLAY_TRIGGERS:
        max_files_per_trigger = Folder(spark, path).size() // (
            _REPLAY_TRIGGERS * _MIN_REPLAY_FILE_BYTES
        )
        target_file_count = _REPLAY_TRIGGERS * min(
            max(max_files_per_trigger, 1), spark.sparkContext.defaultParallelism
        )
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / target_file_count)
        ).parquet(path)
        df = reader.parquet(path)
    file_count = len(df.inputFiles())
    return read_parquet_stream(
        spark,
        path,
        schema,
        (
            math.ceil(file_count / _REPLAY_TRIGGERS)
            if file_count > _REPLAY_TRIGGERS + 1
            else 1
        ),
    )
