"""Versioned output with atomic commits, so readers only see complete results.

A job writes its tables to a new subfolder, a *version*, and commits it by writing a small manifest.
Readers discover versions through the manifests, so an interrupted job leaves the previous version
active, and a rerun supersedes earlier output without overwriting or deleting anything.

    <folder>/_editions/0000000007.json
    <folder>/0000000007-<random>/<table>/part-....parquet
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarbook.files import Folder
from cellarbook.session import run_concurrently


@dataclass
class OutputVersion:
    """The tables and metadata published together by one run."""

    spark: SparkSession
    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of a table or file in this version."""
        return f"{self.path}/{name}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Write a Parquet table with the given writer `options` and read it back."""
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            self.location(name)
        )
        self.schemas[name] = rows.schema.jsonValue()
        return self.read(name)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back, keyed by name."""
        stored_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, stored_dfs))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this version using its recorded schema."""
        if name not in self.schemas:
            raise FileNotFoundError(
                f"{self.path} has no table {name}; it has: {', '.join(sorted(self.schemas))}"
            )
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            self.location(name)
        )


class VersionedStore:
    """An output folder with numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._subfolders = Folder(spark, self.folder)
        self._records = Folder(spark, f"{self.folder}/_editions")
        self._own: dict[int, str] = {}

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [
            int(name.removesuffix(".json"))
            for name in self._records.names(r"\d+\.json")
        ]

    def edition(self, number: int) -> OutputVersion:
        """Load a committed version by number."""
        manifest = json.loads(self._records.read_text(f"{number:010d}.json"))
        return OutputVersion(
            self.spark,
            number,
            f"{self.folder}/{manifest['subfolder']}",
            manifest["notes"],
            manifest["schemas"],
        )

    def newest_first(self) -> Iterator[OutputVersion]:
        """Lazily load the committed versions, newest first."""
        return map(self.edition, reversed(self.numbers()))

    def latest(self) -> OutputVersion:
        """Return the latest committed version."""
        version = next(self.newest_first(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return version

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        schema = StructType.fromJson(self.latest().schemas[name])
        return self.spark.read.schema(schema).parquet(
            *(version.location(name) for version in self.newest_first())
        )

    @contextmanager
    def publish(
        self, number: int | None = None, **notes: Any
    ) -> Iterator[OutputVersion]:
        """Open version `number` (the next one by default) and commit it if the block succeeds."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        subfolder = self._subfolders.make_subfolder(f"{number:010d}")
        version = OutputVersion(self.spark, number, f"{self.folder}/{subfolder}", notes)
        yield version
        manifest = {
            "subfolder": subfolder,
            "notes": version.notes,
            "schemas": version.schemas,
        }
        self._records.create_text(f"{number:010d}.json", json.dumps(manifest))
        self._own[number] = subfolder

    def withdraw_own(self, keep: Container[int]) -> None:
        """Delete the versions published by this instance, except those in `keep`. Other runs are unaffected."""
        for number in [number for number in self._own if number not in keep]:
            self._records.remove_made(f"{number:010d}.json")
            self._subfolders.remove_made(self._own.pop(number))
