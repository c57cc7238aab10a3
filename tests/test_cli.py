"""End-to-end CLI tests, from command-line arguments to published output. The CSV input is synthetic."""

from pathlib import Path

import pandas as pd
import pytest

from evenkeel import cli
from evenkeel.health import read_table, read_train
from evenkeel.models.base import MajorityClassLearner
from evenkeel.models.classifier import Classifier
from evenkeel.queries import profiling_sql, scoring_sql
from evenkeel.streaming.running import read_published
from tests.made_up import CSV_FILES
from tests.support import assert_matches_sql


def write_landing_table(spark, tables_dir, table_name, tmp_path):
    read_table(spark, tables_dir, table_name).write.parquet(f"{tmp_path}/{table_name}")
    return f"{tmp_path}/{table_name}"


def test_profile_writes_all_chart_tables(spark, awkward_tables, tmp_path, capsys):
    cli.main(["profile", awkward_tables, str(tmp_path)])
    assert f"Published {tmp_path}/v000001" in capsys.readouterr().out
    table_paths = [
        path
        for path in (tmp_path / "v000001").iterdir()
        if hasattr(profiling_sql, path.name.upper())
    ]
    assert len(table_paths) == 14
    for path in table_paths:
        assert_matches_sql(
            spark.read.parquet(str(path)),
            getattr(profiling_sql, path.name.upper()),
            awkward_tables,
        )


@pytest.mark.parametrize(
    ("command", "tables"), [("load", "v000001"), ("stream-csv", "tables")]
)
def test_csv_commands_write_three_typed_tables(spark, tmp_path, command, tables):
    for (dataset, filename), lines in CSV_FILES.items():
        Path(tmp_path, "in", dataset).mkdir(parents=True, exist_ok=True)
        Path(tmp_path, "in", dataset, filename).write_text("\n".join(lines))
    cli.main([command, f"{tmp_path}/in", f"{tmp_path}/out"])
    accepted_counts = {
        path.parent.name: len(pd.read_parquet(path))
        for path in tmp_path.glob(f"out/{tables}/*/status=ok")
    }
    assert accepted_counts == {"train": 4, "test": 1, "template": 3}


def test_prepare_writes_train_and_valid_splits_for_both_matrices(
    spark, awkward_tables, tmp_path
):
    cli.main(
        ["prepare", awkward_tables, str(tmp_path), "--seed", "7", "--drop-repeated"]
    )
    assert [
        len(pd.read_parquet(path))
        for path in sorted(tmp_path.glob("v000001/*/matrix/split=*"))
    ] == [73, 19] * 2


def test_prepare_supports_unstratified_holdout_of_custom_size(
    spark, awkward_tables, tmp_path
):
    cli.main(
        [
            "prepare",
            awkward_tables,
            str(tmp_path),
            "--valid-share",
            "0.5",
            "--no-stratify",
        ]
    )
    assert [
        len(pd.read_parquet(path))
        for path in tmp_path.glob("v000001/tree/matrix/split=*")
    ] == [46, 46]


def test_compare_rejects_prior_adjustment_for_weighted_models(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(SystemExit, match="twice"):
        cli.main(["compare", awkward_tables, str(tmp_path), "--adjust-priors"])


def test_train_survey_saves_model_with_requested_encodings(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli.submission, "FINAL_MODEL", MajorityClassLearner())
    cli.main(
        [
            "train-survey",
            small_tables,
            str(tmp_path),
            "--by-frequency",
            "usual_meal",
            "diet_type",
        ]
    )
    encoding = Classifier.load(spark, f"{tmp_path}/v000001/model").encoding
    assert encoding.names()[-2:] == [
        "remainder__usual_meal_code",
        "remainder__diet_type_code",
    ]
    assert not any(name.startswith("cat__diet_type") for name in encoding.names())


def test_combine_publishes_combined_table(spark, empty_tables, tmp_path):
    cli.main(["combine", empty_tables, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "v000001/combined").columns[-1] == "stacked"


def test_monitoring_commands_publish_tables(spark, awkward_tables, tmp_path):
    cli.main(
        [
            "stream-gaps",
            write_landing_table(spark, awkward_tables, "health_feed", tmp_path),
            f"{tmp_path}/gaps",
        ]
    )
    assert read_published(spark, f"{tmp_path}/gaps").toPandas().n_rows.sum() == 40 * 13
    predictions_path = write_landing_table(
        spark, awkward_tables, "outside_predictions", tmp_path
    )
    cli.main(
        [
            "stream-metrics",
            predictions_path,
            f"{tmp_path}/scores",
            "--tables",
            awkward_tables,
        ]
    )
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/scores"),
        scoring_sql.PREDICTION_SCORES,
        awkward_tables,
    )
