"""Streaming tests that stop and restart queries between input batches. All records and CSV lines are synthetic."""

import time
from datetime import date, datetime
from pathlib import Path

import pytest

from evenkeel import health
from evenkeel.execution import create_local_dataframe
from evenkeel.health import KEY, REVISION, ROLES, RUN_KEYS, TABLE_SCHEMAS
from evenkeel.queries.scoring import prediction_scores
from evenkeel.streaming import monitors
from evenkeel.streaming.running import read_landing_stream, read_published
from tests.support import assert_same_rows, collect_rows


def append_to_landing(df, tmp_path):
    df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")


def delete_last_commit(checkpoint_dir: Path):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


def test_late_and_duplicate_rows_are_counted_once_by_event_date(spark, tmp_path):
    schema = "id bigint, revision int, observed_at timestamp_ntz, received_at timestamp_ntz, bmi double"
    early_ts = datetime(2025, 9, 1, 23, 59)
    late_ts = datetime(2025, 12, 1)
    duplicate_row = (1, 1, early_ts, early_ts, None)
    for batch in (
        [duplicate_row, duplicate_row, (2, 1, None, late_ts, 20.0)],
        [
            duplicate_row,
            (1, 2, early_ts, late_ts, 21.0),
            (3, 1, early_ts, late_ts, float("nan")),
        ],
    ):
        append_to_landing(create_local_dataframe(spark, batch, schema), tmp_path)
        stream_df = read_landing_stream(spark, f"{tmp_path}/landing", schema)
        query = monitors.monitor_missing_rates(
            stream_df, [KEY, REVISION], health.feed_day(), ["bmi"], str(tmp_path)
        )
        query.awaitTermination()
    assert sorted(collect_rows(read_published(spark, str(tmp_path)))) == [
        (date(2025, 9, 1), "bmi", 3, 2, pytest.approx(200 / 3)),
        (date(2025, 12, 1), "bmi", 1, 0, 0.0),
    ]


def test_final_streaming_scores_match_batch_scores(spark, awkward_tables, tmp_path):
    predictions_df = health.read_table(spark, awkward_tables, "outside_predictions")

    def run_monitor():
        stream_df = read_landing_stream(
            spark, f"{tmp_path}/landing", TABLE_SCHEMAS["outside_predictions"]
        )
        labels_df = health.read_train(spark, awkward_tables)
        query = monitors.monitor_prediction_scores(
            stream_df, labels_df, ROLES, RUN_KEYS, str(tmp_path)
        )
        query.awaitTermination()
        return query._jsq.explainInternal(False)

    append_to_landing(predictions_df.filter("model = 'oak'"), tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        labels_subplan = run_monitor().rpartition("Sort [")[2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "health_condition" in labels_subplan and "Exchange" not in labels_subplan
    assert [row.model for row in read_published(spark, str(tmp_path)).collect()] == [
        "oak"
    ]
    append_to_landing(predictions_df, tmp_path)
    run_monitor()
    delete_last_commit(tmp_path / "checkpoint")
    run_monitor()
    assert_same_rows(
        collect_rows(read_published(spark, str(tmp_path))),
        collect_rows(prediction_scores(spark, awkward_tables)),
    )
