"""Fixtures that force the query plans the operators use on large corpora."""

import pytest

from spendloom.operators import joins
from tests.support import settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that every lookup uses a salted shuffle join."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
