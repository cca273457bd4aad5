"""Fault injection helper for simulating a job failure during a write."""

import contextlib
from unittest.mock import patch

import pytest

from riskloom.sources.files import Folder


@contextlib.contextmanager
def stopped_before_commit(table: str, after_commits: int = 0):
    """Inject a failure after data for ``table`` is written but before it is committed, and assert the block raises."""
    original_mark = Folder.mark
    allowed_commits = iter(range(after_commits))

    def failing_mark(folder: Folder, name: str) -> None:
        if f"/{table}/" in folder.path and next(allowed_commits, None) is None:
            raise RuntimeError("stopped on purpose")
        original_mark(folder, name)

    with patch.object(Folder, "mark", failing_mark), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
