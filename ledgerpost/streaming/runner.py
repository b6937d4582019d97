"""Micro-batch execution of streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerpost.session import configured
from ledgerpost.settings import Settings
from ledgerpost.sinks.outputs import Outputs
from ledgerpost.workspace import scratch_scope

_CONF_PREFIX = "spark.sql.streaming"
_CLASS_PREFIX = "org.apache.spark.sql.execution.streaming"


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    name: str,
    outputs: Outputs,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows, resuming from checkpoint ``name``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    Any tables it stages are deleted after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    spark = df.sparkSession
    interval = outputs.settings.follow_every
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", outputs.checkpoint(name))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_with_cleanup)
    )
    with configured(spark, _stream_options(spark, keeps_running=bool(interval))):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_to_table(
    totals: DataFrame, name: str, key_columns: list[str], settings: Settings
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table; return the table.

    The rows hold full totals rather than deltas, so replaying a batch is idempotent.
    """
    outputs = Outputs.of(totals.sparkSession, settings)
    table = outputs.keyed_table(name, *key_columns, schema=totals.schema)
    run_stream(totals, table.upsert, name, outputs)
    return table.read()


def _stream_options(spark: SparkSession, keeps_running: bool) -> dict[str, str]:
    """Return the streaming configuration, preferring values already set on the session."""
    defaults = {
        # Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk rather
        # than on the heap, and checkpoints only the changes.
        f"{_CONF_PREFIX}.stateStore.providerClass": f"{_CLASS_PREFIX}.state.RocksDBStateStoreProvider",
        f"{_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # A query that terminates cannot rely on background threads to compact and close its state store.
        f"{_CONF_PREFIX}.stateStore.unloadOnCommit": (
            "false" if keeps_running else "true"
        ),
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}
