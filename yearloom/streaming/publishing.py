"""A streaming sink that commits each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yearloom.session import temporary_default_settings
from yearloom.sources.outputs import Draft, OutputFolder

# These jobs have no watermark, so their state grows without bound and must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, Draft], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch of new or updated rows as an output edition.

    Without a trigger ``interval`` such as '5 minutes', the query processes all available data and
    stops. Its checkpoint is stored in the output directory, so a restart resumes it. Each edition
    records its batch ID, so a committed batch that Spark replays on restart is not applied twice.
    """
    # Cache the last committed edition to avoid listing the output directory for every batch.
    last_edition: Draft | None = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_edition
        output = OutputFolder(batch_df.sparkSession, output_dir)
        last_batch_id = (last_edition or output.current()).notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"{output_dir} is ahead of its stream's checkpoint")
        if batch_id == last_batch_id:
            # A replayed batch must still be fully consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publish(last_edition, batch_id=batch_id) as draft:
            apply_batch(batch_df, draft)
        last_edition = draft

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    # A query copies the session configuration when it starts.
    with _settings_lock, temporary_default_settings(
        stream_df.sparkSession, _STATE_STORE_SETTINGS
    ):
        return writer.start(checkpointLocation=f"{output_dir}/_progress")
