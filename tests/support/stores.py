"""Test doubles for external systems."""

import json
import uuid

from rowtide.sources.sql_store import SqlStore


def make_recording_store(log_dir):
    """Create a SQL store that logs committed calls to a directory, including executor calls."""
    log_dir.mkdir()

    class Connection:
        """Fake DB-API connection that buffers calls and writes them to a file on commit."""

        def __init__(self):
            self.calls = []

        def cursor(self):
            return self

        def execute(self, statement):
            self.calls.append([statement])

        def executemany(self, statement, rows):
            self.calls.extend([statement, *row] for row in rows)

        def commit(self):
            (log_dir / uuid.uuid4().hex).write_text(json.dumps(self.calls))
            self.calls = []

        def close(self):
            assert not self.calls

    return SqlStore(Connection, connections=2)


def read_committed_calls(log_dir):
    """Return the sorted calls committed to a store created by ``make_recording_store``."""
    return sorted(
        call for path in log_dir.iterdir() for call in json.loads(path.read_text())
    )
