"""Keyed streaming state: upload tasks from status events, flow status from snapshots.

Late and repeated items land where their event time or revision puts them, so
the tables equal those of the batch jobs. An upload's events are entries of a
state map: a batch writes only its new events, however long the history. A flow
keeps stretches of consecutive revisions with the same status, so its state
grows with changes and gaps, not with snapshots.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from skyframe.operators.tasks import MIN_REASON_LENGTH
from skyframe.schema import LSM_FLOWS, UPLOAD_EVENTS
from skyframe.session import scratch_folder
from skyframe.streaming import changelog

TASK_SCHEMA = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("files_uploaded", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])
# Times in the state are microseconds since 1970.
_EVENT_KEY = T.StructType([T.StructField("event_id", T.LongType())])
_EVENT = T.StructType([T.StructField("at", T.LongType()), T.StructField("message", T.StringType())])
_LATEST = T.StructType([
    T.StructField("at", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("files", T.LongType()),
])
# State maps need this store; Spark's default one rewrites a key's whole state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FLOW_STATE_SCHEMA = T.StructType([
    T.StructField("flow_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("since", T.TimestampNTZType()),
    T.StructField("n_changes", T.LongType()),
])
_STRETCHES = T.StructType([
    T.StructField("first", T.ArrayType(T.IntegerType())),
    T.StructField("last", T.ArrayType(T.IntegerType())),
    T.StructField("status", T.ArrayType(T.StringType())),
    T.StructField("since", T.ArrayType(T.TimestampNTZType())),
])


def fold_messages(messages: list[str]) -> str | None:
    """The reason that an upload's messages add up to: a missing or too short one is replaced, else they are joined."""
    reason = None
    for message in messages:
        reason = message if reason is None or len(reason) < MIN_REASON_LENGTH else f"{reason}, {message}"
    return reason


class TaskState(StatefulProcessor):
    """Folds an upload's status events; each event is one entry of a map, written once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getMapState("events", _EVENT_KEY, _EVENT)
        self.latest = handle.getValueState("latest", _LATEST)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        latest = tuple(self.latest.get()) if self.latest.exists() else (None, None, None, 0)
        for frame in rows:
            for event_id, status, message, has_file, at in zip(*(frame[c].tolist() for c in ("event_id", "status", "message", "has_file", "at"))):
                if self.events.containsKey((event_id,)):
                    continue
                self.events.updateValue((event_id,), (at, message if isinstance(message, str) else None))
                files = latest[3] + bool(has_file)
                newer = latest[0] is None or (at, event_id) > latest[:2]
                latest = (at, event_id, status, files) if newer else (*latest[:3], files)
        self.latest.update(latest)
        said = sorted((event[0], event_key[0], event[1]) for event_key, event in self.events.iterator() if event[1] is not None)
        yield pd.DataFrame({
            "upload_id": [key[0]], "status": [latest[2]], "reason": [fold_messages([m for _, _, m in said])],
            "files_uploaded": [latest[3]], "last_update": [pd.Timestamp(latest[0], unit="us")],
        })

    def close(self) -> None:
        pass


def task_updates(events: DataFrame) -> DataFrame:
    """Streaming (update mode) current task rows of the uploads each micro-batch touches."""
    at = F.unix_micros(F.to_timestamp_ltz(F.concat(F.col("event_time").cast("string"), F.lit("+00:00"))))
    ev = events.select("upload_id", "event_id", "status", "message", F.col("file_name").isNotNull().alias("has_file"), at.alias("at"))
    return ev.groupBy("upload_id").transformWithStateInPandas(TaskState(), TASK_SCHEMA, "Update", "None")


def add_snapshots(stretches: list[tuple], snapshots: list[tuple]) -> list[tuple]:
    """Stretches ``(first, last, status, since)`` of consecutive revisions, in order, after more snapshots.

    ``snapshots`` are ``(revision, status, written_at)``. A revision inside a
    stretch is a repeated one; one in a gap may join the stretches beside it.
    """
    new = {r: (r, r, status, at) for r, status, at in snapshots}
    known = sorted([*stretches, *new.values()], key=lambda s: (s[0], -s[1]))
    out: list[tuple] = []
    for first, last, status, since in known:
        if out and last <= out[-1][1]:
            continue
        if out and out[-1][1] + 1 == first and out[-1][2] == status:
            out[-1] = (out[-1][0], last, status, out[-1][3])
        else:
            out.append((first, last, status, since))
    return out


def _flow_state_fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stretches = list(zip(*state.get)) if state.exists else []
    for batch in batches:
        statuses = [s if isinstance(s, str) else None for s in batch["status"]]
        stretches = add_snapshots(stretches, list(zip(batch["revision"].tolist(), statuses, batch["written_at"])))
    state.update(tuple(list(column) for column in zip(*[(int(f), int(t), s, pd.Timestamp(at).to_pydatetime()) for f, t, s, at in stretches])))
    # Stretches with a gap between them, but the same status, are no change.
    changes = [s for i, s in enumerate(stretches) if not i or stretches[i - 1][2] != s[2]]
    yield pd.DataFrame({"flow_id": [key[0]], "status": [changes[-1][2]], "since": [changes[-1][3]], "n_changes": [len(changes)]})


def flow_state_updates(flows: DataFrame) -> DataFrame:
    """Streaming (update mode) current status rows of the flows each micro-batch touches."""
    s = flows.select("flow_id", "revision", "status", "written_at")
    return s.groupBy("flow_id").applyInPandasWithState(
        _flow_state_fn, FLOW_STATE_SCHEMA, _STRETCHES, "update", GroupStateTimeout.NoTimeout
    )


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table out of a folder (files named ``<name>*.parquet``)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_keyed(updates: DataFrame, sink: str, checkpoint: str, name: str) -> None:
    """Run an update-mode stream to completion, appending its rows to a changelog."""
    q = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: changelog.append_batch(df, sink, bid))
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{abs(hash(checkpoint))}")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def fold_upload_events_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep the upload task table current from the event stream; returns the final table.

    Progress and per-upload state live in ``work_dir`` (by default a new folder
    under the checkpoint folder); running again with the same folder resumes.
    """
    work = work_dir or scratch_folder(spark, "tasks-stream")
    events = table_stream(spark, tables_dir, "upload_events", UPLOAD_EVENTS, files_per_batch)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        run_keyed(task_updates(events), f"{work}/tasks", f"{work}/checkpoint", "tasks")
    finally:
        spark.conf.set(STATE_STORE, before)
    return changelog.current(spark, f"{work}/tasks", TASK_SCHEMA, ["upload_id"])


def flow_state_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keep the flow status table current from the snapshot stream; returns the final table."""
    work = work_dir or scratch_folder(spark, "flow-stream")
    flows = table_stream(spark, tables_dir, "lsm_flows", LSM_FLOWS, files_per_batch)
    run_keyed(flow_state_updates(flows), f"{work}/flow_state", f"{work}/checkpoint", "flow_state")
    return changelog.current(spark, f"{work}/flow_state", FLOW_STATE_SCHEMA, ["flow_id"])
