"""Streams equal their batch jobs, also when the input arrives in parts and the job restarts."""

from __future__ import annotations

import glob
import os
import random

from conftest import data_dir, rows_of
from skyframe.plans import tasks as TK
from skyframe.sources.tables import Tables
from skyframe.streaming import state as ST


def _split(spark, src: str, name: str, out: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in its row order; return their paths."""
    df = Tables(spark, src)[name]
    rows = df.collect()
    size = max(1, -(-len(rows) // parts))
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = f"{out}/part{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, folder, name, upto):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        link = f"{folder}/{name}-{i:03d}.parquet"
        if not os.path.exists(link):
            os.symlink(f"{p}/{f}", link)


def test_task_stream_restarts_and_equals_batch(spark, scratch):
    src = data_dir("sf0.01")
    parts = _split(spark, src, "upload_events", f"{scratch}/split", 4)
    inbox = f"{scratch}/inbox"
    _stage(parts, inbox, "upload_events", 2)
    ST.fold_upload_events_stream(spark, inbox, work_dir=f"{scratch}/work", files_per_batch=1)
    _stage(parts, inbox, "upload_events", 4)
    final = ST.fold_upload_events_stream(spark, inbox, work_dir=f"{scratch}/work", files_per_batch=1)
    assert rows_of(final) == rows_of(TK.fold_upload_events(spark, src))


def test_stretches_of_revisions_in_any_order():
    """Made-up snapshots, some missing for good, arrive shuffled, repeated and in parts."""
    rng = random.Random(4)
    for _ in range(300):
        snapshots = [(r, rng.choice("ABB"), r * 10) for r in range(1, 15) if rng.random() < 0.8]
        arrived = snapshots + rng.sample(snapshots, len(snapshots) // 3)
        rng.shuffle(arrived)
        cut, stretches = rng.randrange(len(arrived) + 1), []
        for part in (arrived[:cut], arrived[cut:]):
            stretches = ST.add_snapshots(stretches, part)
        whole = [s for i, s in enumerate(snapshots) if not i or (snapshots[i - 1][0] + 1, snapshots[i - 1][1]) != s[:2]]
        assert [(first, status, since) for first, _, status, since in stretches] == whole
