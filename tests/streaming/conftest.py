from __future__ import annotations

import pytest

from tests.support import configured


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Limit shuffle partitions: each opens its own state store, which dominates the runtime of a small stream."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
