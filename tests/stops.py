"""Fault injection helpers that crash a job once its files are written, just before or after the commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from cellarbook.files import Folder


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_recording(shelf: str, after: int = 0) -> Iterator[None]:
    """Allow `after` more commits to directories named `shelf`, then raise `Stopped` before the next one."""
    original_create_text = Folder.create_text
    allowed_commits = iter(range(after))

    def fail_before_commit(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{shelf}/_editions")
            and next(allowed_commits, None) is None
        ):
            raise Stopped(name)
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", fail_before_commit):
        yield


@contextmanager
def stop_after_recording(shelf: str) -> Iterator[None]:
    """Raise `Stopped` after a commit to a directory named `shelf` succeeds but before it is acknowledged."""
    original_create_text = Folder.create_text

    def fail_after_commit(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        if folder.path.endswith(f"/{shelf}/_editions"):
            raise Stopped(name)

    with mock.patch.object(Folder, "create_text", fail_after_commit):
        yield
