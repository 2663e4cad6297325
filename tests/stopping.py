"""Fault injection helpers that simulate a cluster failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from starmill.sources.tables import Table


@contextmanager
def _inject_commit_failure(
    table_name: str, version: int, *, published: bool
) -> Iterator[None]:
    original_commit = Table._commit

    def commit_or_fail(table: Table, *args):
        if not table.path.endswith(f"/{table_name}") or table.version + 1 != version:
            return original_commit(table, *args)
        if published:
            original_commit(table, *args)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


# Inject a failure just before or after the given table version commits; the block must raise it.
fail_before_commit = partial(_inject_commit_failure, published=False)
fail_after_commit = partial(_inject_commit_failure, published=True)
