"""SparkSession builder and default configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job builds and compiles many similar plans in one session; these three settings reduce per-plan overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JIT compiler skips methods above this size, so wide tables run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Boosting runs many short jobs over blocks that are already compact. Unix domain sockets avoid
    # TCP delayed-ACK latency on each job, and compressing the blocks again would only add overhead.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.rdd.compress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("evenkeel").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
