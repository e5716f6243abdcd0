"""Many small files are read by few tasks, and the session's setting is left as it was."""

from __future__ import annotations

from skyframe import session


def test_few_tasks_read_many_small_files(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.txt").write_text(f"{i}\n")
    before = spark.conf.get(session.OPEN_COST)
    with session.many_small_files(spark):
        lines = spark.read.text(str(tmp_path))
        assert lines.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert lines.count() == 400
    assert spark.conf.get(session.OPEN_COST) == before
