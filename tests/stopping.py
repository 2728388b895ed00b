"""Inject a job failure after a table's rows are written but before they are published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from martwright.sources.tables import Draft


@contextmanager
def stop_before_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes of the table, fail any later ones, and expect the block to raise."""
    original_publish = Draft.publish
    attempts = count()

    def publish_or_fail(draft: Draft, properties=None) -> None:
        if draft.table.path.endswith(f"/{table_name}") and next(attempts) >= after:
            raise RuntimeError("stopped by the test")
        original_publish(draft, properties)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
