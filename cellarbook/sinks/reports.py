"""JSON reports that summarize an output version's tables for users and dashboards."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.files import Folder
from cellarbook.session import new_scratch_path
from cellarbook.sinks.shelf import OutputVersion

REPORT_FILE = "report.json"


@dataclass(frozen=True)
class JsonArrayFiles:
    """A JSON array of any size stored in Spark part files, with one comma-prefixed element per line."""

    folder: Folder

    def chunks(self) -> Iterator[bytes]:
        """Stream the complete JSON array as byte chunks."""
        content = chain.from_iterable(
            map(self.folder.read_chunks, self.folder.names(r"part-[\w.-]+"))
        )
        return chain([b"[", next(content, b"").removeprefix(b",")], content, [b"]"])


def write_report(version: OutputVersion, sections: Mapping[str, Any]) -> None:
    """Write the version's JSON report, with undefined metrics as null and dates as ISO 8601 strings.

    `JsonArrayFiles` values are streamed into the output, so the report does not need to fit in memory.
    """
    placeholder, arrays = uuid.uuid4().hex, []

    def encode_value(value: JsonArrayFiles | date) -> str:
        if isinstance(value, JsonArrayFiles):
            arrays.append(value)
            return placeholder
        return value.isoformat()

    text = (
        json.dumps(
            sections,
            indent=2,
            ensure_ascii=False,
            allow_nan=False,
            default=encode_value,
        )
        + "\n"
    )
    prefix, *suffixes = (
        fragment.encode() for fragment in text.split(f'"{placeholder}"')
    )
    streams = (
        chain(array.chunks(), [suffix])
        for array, suffix in zip(arrays, suffixes, strict=True)
    )
    Folder(version.spark, version.path).create_file(
        REPORT_FILE, chain([prefix], *streams)
    )


def read_report(version: OutputVersion) -> dict[str, Any]:
    """Read and parse the version's JSON report."""
    return json.loads(Folder(version.spark, version.path).read_text(REPORT_FILE))


def figures(summary_df: DataFrame) -> dict[str, Any] | None:
    """Collect a single-row DataFrame as a dict of metrics, or return None if it is empty."""
    row = summary_df.first()
    return None if row is None else row.asDict()


def select_metrics(
    metrics: Mapping[str, Any] | None, names: Sequence[str]
) -> dict[str, Any] | None:
    """Return the named metrics, or None if `metrics` is None."""
    return None if metrics is None else {name: metrics[name] for name in names}


def listing(df: DataFrame, *order_by: Column | str) -> JsonArrayFiles:
    """Sort `df` and write it to scratch storage as a JSON array for `write_report`."""
    path = new_scratch_path(df.sparkSession, "listing")
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    df.orderBy(*order_by).select(F.concat(F.lit(","), row_json)).write.text(
        path, compression="none"
    )
    return JsonArrayFiles(Folder(df.sparkSession, path))
