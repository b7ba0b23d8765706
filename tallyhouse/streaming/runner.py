"""Write streams to a table store with exactly-once semantics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import materialize
from tallyhouse.sinks.store import TableStore

_CHECKPOINT_DIR = "_stream"


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files and returns. If ``every`` is set, for example
    to ``"1 minute"``, it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1_000
    every: str | None = None


def run_append_stream(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
) -> None:
    """Pass each micro-batch of a stateless stream to ``process_batch``, which writes to the store."""
    _run_stream(stream, "append", store, process_batch, pace)


def run_update_stream(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
) -> None:
    """Pass each micro-batch's updated rows from a streaming aggregation to ``process_batch``."""
    _run_stream(stream, "update", store, process_batch, pace)


def _run_stream(
    stream: DataFrame,
    output_mode: str,
    store: TableStore,
    process_batch: Callable,
    pace: Pace,
) -> None:
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch = _rebind_to_session(batch, store.spark)
        if output_mode == "update":
            # Spark's state store only advances if the batch is evaluated, even on a replay.
            batch = materialize(batch)
        # Batch IDs are only valid for the checkpoint directory that assigned them.
        stream_id = json.loads(store.folder.read_text(f"{_CHECKPOINT_DIR}/metadata"))[
            "id"
        ]
        if store.progress.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{store.folder.uri} has lost its offsets; rebuild in a new folder."
            )
        # The batch ID is committed with the writes, so a batch replayed after a restart is skipped.
        if batch_id > store.progress.get("batch_id", -1):
            with store.transaction(stream_id=stream_id, batch_id=batch_id):
                process_batch(batch)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.folder.uri}/{_CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since AQE may be disabled in the stream's own session."""
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
