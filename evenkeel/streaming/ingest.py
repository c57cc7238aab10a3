"""Streaming ingestion of CSV files from a landing folder into typed tables."""

import time
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenkeel.sources.csv_files import CsvLayout, LoadedTable, has_header, read_csv
from evenkeel.storage import exists
from evenkeel.streaming.running import Pace

# Polling intervals in seconds: one for query termination, one for datasets that have no files yet.
WATCH_INTERVAL = 0.1
LANDING_INTERVAL = 10.0


def ingest_csv(
    spark: SparkSession,
    landing_folder: str,
    layouts: Mapping[str, CsvLayout],
    folder: str,
    trigger_config: Pace = Pace(),
) -> None:
    """Run one streaming query per dataset, from ``<landing_folder>/<dataset>/`` into ``<folder>/tables/<dataset>``.

    Valid and rejected rows are appended together by Spark's file sink, whose commit log ensures each input
    file is ingested exactly once across failures and restarts. A query starts once its first header is
    available, so dataset arrival order and column order do not matter. If one query fails, the others are
    stopped and its error is raised. With a trigger interval, the call blocks until a query fails or is stopped.
    """
    queries: dict[str, StreamingQuery] = {}

    def start_new_queries() -> None:
        for dataset, layout in layouts.items():
            if dataset not in queries and has_header(
                spark, f"{landing_folder}/{dataset}"
            ):
                writer = read_csv(
                    spark,
                    f"{landing_folder}/{dataset}",
                    layout,
                    trigger_config.source_options,
                ).writeStream
                sink = (
                    writer.format("parquet")
                    .partitionBy("status")
                    .option("path", f"{folder}/tables/{dataset}")
                )
                queries[dataset] = trigger_config.start(
                    sink, f"{folder}/checkpoints/{dataset}"
                )

    try:
        start_new_queries()
        should_stop = any if trigger_config.interval else all
        while not should_stop(
            [query.awaitTermination(WATCH_INTERVAL) for query in queries.values()]
        ):
            if trigger_config.interval and len(queries) < len(layouts):
                time.sleep(LANDING_INTERVAL)
                start_new_queries()
    finally:
        for query in queries.values():
            query.stop()


def read_ingested_tables(
    spark: SparkSession, layouts: Mapping[str, CsvLayout], folder: str
) -> dict[str, LoadedTable]:
    """Return the tables that ``ingest_csv`` has created so far, keyed by dataset name."""
    tables = {
        name: LoadedTable(spark, f"{folder}/tables/{name}", layout)
        for name, layout in layouts.items()
    }
    return {name: table for name, table in tables.items() if exists(spark, table.path)}
