"""Running aggregates over streams with late and duplicate rows.

Rows are deduplicated by key using the state store, then fed into a streaming aggregation.
There is no watermark, because rows must be counted no matter how late they arrive.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.aggregates import percent
from evenkeel.functions.columns import column, nan_to_null
from evenkeel.operators.long_form import feature_name_column
from evenkeel.operators.metrics import (
    STANDARD_METRICS,
    ClassMetric,
    compute_confusion_counts,
    compute_scores_from_counts,
)
from evenkeel.roles import ColumnRoles
from evenkeel.storage import write_bucketed_table
from evenkeel.streaming.running import Pace, publish_after_each_batch


def monitor_missing_rates(
    stream_df: DataFrame,
    dedup_keys: Sequence[str],
    day: Column,
    features: Sequence[str],
    folder: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a table of missing value rates per feature and ``day``, deduplicating rows on ``dedup_keys``."""
    null_flags = F.array(*[nan_to_null(stream_df, name).isNull() for name in features])
    null_counts = F.array(
        *[F.count_if(F.col("gaps")[position]) for position in range(len(features))]
    )
    deduped_df = deduplicate_stream(
        stream_df.select(
            *map(column, dedup_keys), day.alias("day"), null_flags.alias("gaps")
        ),
        dedup_keys,
    )
    totals_df = deduped_df.groupBy("day").agg(
        F.count("*").alias("n_rows"), null_counts.alias("missing")
    )

    def compute_missing_rates(daily_df: DataFrame) -> DataFrame:
        exploded_df = daily_df.select(
            "day", "n_rows", F.posexplode("missing").alias("position", "n_missing")
        )
        pct_missing = percent(F.col("n_missing"), F.col("n_rows"))
        return exploded_df.select(
            "day",
            feature_name_column(features),
            "n_rows",
            "n_missing",
            pct_missing.alias("pct_missing"),
        )

    return publish_after_each_batch(totals_df, compute_missing_rates, folder, pace)


def monitor_prediction_scores(
    predictions_df: DataFrame,
    labelled_df: DataFrame,
    roles: ColumnRoles,
    run_keys: Sequence[str],
    folder: str,
    metrics: Sequence[ClassMetric] = STANDARD_METRICS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a table of each run's scores against static labels, deduplicating predictions by run and key.

    The keys and labels of ``labelled_df`` are written once as a bucketed table, so the join shuffles only the micro-batch.
    """
    target = roles.require_target(labelled_df)
    dedup_keys = [roles.key, *run_keys]
    deduped_df = deduplicate_stream(
        predictions_df.select(*map(column, dedup_keys), "predicted"), dedup_keys
    )
    ground_truth_df = write_bucketed_table(
        labelled_df.select(column(roles.key), column(target)), roles.key
    )
    counts_df = compute_confusion_counts(
        deduped_df.join(ground_truth_df, roles.key), target, run_keys
    )
    return publish_after_each_batch(
        counts_df,
        lambda batch_df: compute_scores_from_counts(batch_df, run_keys, metrics),
        folder,
        pace,
    )


def deduplicate_stream(stream_df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``dedup_keys``, keeping the first row seen for each key.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a row
    would be shuffled to one task. To limit this skew, each Arrow batch is deduplicated first.
    """
    keys = list(dedup_keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
