"""Batch jobs that write exports, tables, snapshots and reports.

Each job publishes a version in its output folder, so it can safely be interrupted and rerun at any point.
"""


class InsufficientDataError(ValueError):
    """Raised when the input has no usable data for the requested report."""
