"""Helpers for starting checkpointed streaming queries and publishing small result tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evenkeel.storage import VersionedOutput

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Number of result versions (one per micro-batch) to retain, so that in-flight reads can finish.
MAX_RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings. Without an ``interval``, the query processes the available data and stops."""

    files_per_batch: int = 1000
    interval: str | None = None

    @property
    def source_options(self) -> dict[str, object]:
        # By default Spark skips files that are more than a week older than the newest one.
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def read_landing_stream(
    spark: SparkSession, folder: str, schema: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(**trigger_config.source_options)
        .parquet(folder)
    )


def publish_after_each_batch(
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """After each micro-batch, apply ``transform`` to the aggregate and publish a new version of ``<folder>/table``.

    Each version is written from the complete aggregate, so the write is idempotent: a batch that is
    replayed after a failure publishes the same table again.
    """
    spark = aggregated_df.sparkSession
    output = VersionedOutput(spark, f"{folder}/table")

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with output.publish() as path:
            transform(batch_df).write.parquet(path)
        output.discard_own(keep=MAX_RETAINED_VERSIONS)

    with _use_rocksdb_state_store(spark):
        return trigger_config.start(
            aggregated_df.writeStream.outputMode("complete").foreachBatch(
                publish_batch
            ),
            f"{folder}/checkpoint",
        )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table version that ``publish_after_each_batch`` committed to ``folder``."""
    return spark.read.parquet(VersionedOutput(spark, f"{folder}/table").current())


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured.

    Without a watermark, keys are never evicted, so in-memory state would outgrow the executor heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
