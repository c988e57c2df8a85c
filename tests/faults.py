"""Fault injection: fail a job after it writes a table's files but before it commits them."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from spinledger.sources.table import Table


@contextmanager
def stopped_before_commit(table_name: str):
    """Fail commits to the table whose path ends with `table_name` and assert the block raises."""
    original_publish = Table._publish

    def publish_or_fail(table, version):
        if table.root.endswith(table_name):
            raise RuntimeError("stopped for the test")
        original_publish(table, version)

    with patch.object(Table, "_publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
