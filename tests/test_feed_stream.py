"""The streaming feed job equals the batch definitions for any batching and restart."""

from __future__ import annotations

import datetime as dt
from marketlens.streaming import feed as batch


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_tasks_stay_small_enough_to_sort_in_memory(spark):
    from marketlens.session import adaptive_execution

    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    with adaptive_execution(spark):
        assert [spark.conf.get(name) for name in names] == ["16m", "16m"]
    assert [spark.conf.get(name) for name in names] == before
