"""The compacted update log reads the same table as one that never compacts."""

from __future__ import annotations

import os
import tempfile

from newsfacets.streaming.sinks import UpdateLog

# Per micro-batch: the keys it changed and their new running totals.
BATCHES = [
    [("a", 1), ("b", 2)],
    [("a", 3)],
    [("c", 1)],
    [("b", 5), ("c", 2)],
    [("d", 7)],
    [("a", 4)],
    [("e", 1)],
]


def _table(log, spark):
    return sorted(tuple(r) for r in log.current(spark).collect())


def test_compaction_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="log-")
    plain = UpdateLog(os.path.join(root, "plain"), ["k"], compact_every=0)
    compacted = UpdateLog(os.path.join(root, "compacted"), ["k"], compact_every=2)
    for batch_id, rows in enumerate(BATCHES):
        df = spark.createDataFrame(rows, "k string, total long")
        plain.write_batch(df, batch_id)
        compacted.write_batch(df, batch_id)
        assert _table(compacted, spark) == _table(plain, spark)
    assert sorted(os.listdir(compacted.snapshots)) == ["upto=2", "upto=4", "upto=6"]
    assert _table(plain, spark) == [("a", 4), ("b", 5), ("c", 2), ("d", 7), ("e", 1)]


def test_unfinished_snapshot_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="log-")
    log = UpdateLog(os.path.join(root, "t"), ["k"], compact_every=2)
    for batch_id, rows in enumerate(BATCHES[:3]):
        log.write_batch(spark.createDataFrame(rows, "k string, total long"), batch_id)
    # A snapshot that stopped before committing: wrong content and no success marker.
    spark.createDataFrame([("a", 99)], "k string, total long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{log.snapshots}/upto=9")
    assert not os.path.exists(f"{log.snapshots}/upto=9/_SUCCESS")
    assert _table(log, spark) == [("a", 3), ("b", 2), ("c", 1)]
