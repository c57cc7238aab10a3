"""Run jobs on the student health dataset.

Each batch job publishes its results as a new version of its output directory.
"""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from evenkeel import health
from evenkeel.encoding.recipes import build_standard_recipes, build_tree_recipe
from evenkeel.evaluation.combination import combine_predictions
from evenkeel.health import (
    CSV_LAYOUTS,
    HEALTH_SCORES,
    KEY,
    RATIOS,
    REVISION,
    ROLES,
    TABLE_SCHEMAS,
)
from evenkeel.models.classifier import Classifier
from evenkeel.operators.splits import SEED, VALIDATION_FRACTION
from evenkeel.operators.weights import balanced
from evenkeel.plans import experiments, explanations, holdout, report, submission
from evenkeel.plans.loading import line_counts, load_delivery
from evenkeel.plans.study import Study, run_study
from evenkeel.session import build_session
from evenkeel.storage import VersionedOutput, write_table
from evenkeel.streaming import ingest, monitors, scoring
from evenkeel.streaming.running import Pace, read_landing_stream

PREVIEW_ROWS = 40


def study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the raw CSV files, compare and explain the models, and write the submission."""
    study_config = Study(
        CSV_LAYOUTS, ROLES, HEALTH_SCORES, RATIOS, **_holdout_options(args)
    )
    return run_study(spark, args.input, args.output, study_config)


def submit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the final model on the raw CSV files and write the submission."""
    return submission.csv_to_submission(
        spark, args.input, args.output, CSV_LAYOUTS, ROLES, RATIOS, args.seed
    ).rows


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw CSV files into typed tables and quarantine rejected lines."""
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return line_counts(load_delivery(spark, args.input, CSV_LAYOUTS, output_dir))


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the health tables and write the data for each exploratory chart."""
    train_df, test_df = health.read_datasets(spark, args.input).values()
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return report.write_exploratory_report(
            train_df, test_df, ROLES, HEALTH_SCORES, output_dir
        )


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write training and validation feature matrices from the health tables."""
    train_df = health.read_train(spark, args.input)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return holdout.prepare_matrices(
            train_df,
            ROLES,
            build_standard_recipes(ROLES),
            output_dir,
            args.drop_incomplete,
            args.drop_repeated,
            **_holdout_options(args),
        )


def compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate, refit and rank a set of models on the health tables."""
    preset = {
        "baselines": experiments.baselines(ROLES),
        "weighted-baselines": experiments.baselines(ROLES, balanced),
        "boosters": experiments.boosters(ROLES, seed=args.seed),
        "boosters-with-ratios": experiments.boosters(ROLES, RATIOS, args.seed),
    }[args.models]
    if args.adjust_priors and preset.weight_rule is balanced:
        raise SystemExit(
            "--adjust-priors would correct weighted models twice. Use it with --models baselines."
        )
    train_df = health.read_train(spark, args.input)
    experiment = replace(preset, adjust_priors=args.adjust_priors)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return experiments.compare_models(
            train_df, ROLES, experiment, output_dir, **_holdout_options(args)
        ).scores


def importance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each booster's most important features on the health tables."""
    train_df = health.read_train(spark, args.input)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return explanations.most_important_columns(
            train_df, ROLES, output_dir, args.top, args.ratios, **_holdout_options(args)
        )


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute feature attributions for each booster's holdout predictions on the health tables."""
    train_df = health.read_train(spark, args.input)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return explanations.explain_boosters(
            train_df, ROLES, output_dir, args.ratios, **_holdout_options(args)
        )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the final model on the health tables, save it, and score the unlabelled records."""
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return submission.train_and_score(
            *health.read_datasets(spark, args.input).values(), ROLES, RATIOS, output_dir
        )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the unlabelled records of a health table with a saved model."""
    records_df = health.read_table(spark, args.input, args.table)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return submission.score_with_saved(
            records_df, args.model, f"{output_dir}/scored"
        )


def train_survey(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a model on the health survey table, encoding high-cardinality features by frequency rank."""
    survey_df = health.read_table(spark, args.input, "health_survey")
    roles = health.SURVEY_ROLES
    recipe = build_tree_recipe(roles, by_frequency=args.by_frequency)
    with VersionedOutput(spark, args.output).publish() as output_dir:
        classifier, split_df = holdout.train_on_holdout(
            survey_df,
            roles,
            recipe,
            submission.FINAL_MODEL,
            f"{output_dir}/model",
            **_holdout_options(args),
        )
        return write_table(
            classifier.predict(split_df).drop(*roles.features),
            f"{output_dir}/predictions",
        )


def combine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ensemble the external model predictions in the health tables by averaging, voting and stacking."""
    predictions_df = health.read_table(spark, args.input, "outside_predictions")
    with VersionedOutput(spark, args.output).publish() as output_dir:
        return combine_predictions(
            predictions_df,
            health.read_train(spark, args.input),
            ROLES,
            f"{output_dir}/combined",
        )


def stream_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream CSV files from a landing directory and append them to typed tables."""
    ingest.ingest_csv(
        spark, args.input, CSV_LAYOUTS, args.output, Pace(interval=args.every)
    )


def stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream feed records from a landing directory and maintain the latest prediction for each record."""
    feed_df = read_landing_stream(spark, args.input, TABLE_SCHEMAS["health_feed"])
    model = Classifier.load(spark, args.model)
    scoring.score_feed(
        feed_df, model, ROLES, REVISION, args.output, Pace(interval=args.every)
    ).awaitTermination()


def stream_gaps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream feed records from a landing directory and track each feature's daily missing rate."""
    feed_df = read_landing_stream(spark, args.input, TABLE_SCHEMAS["health_feed"])
    trigger = Pace(interval=args.every)
    query = monitors.monitor_missing_rates(
        feed_df,
        [KEY, REVISION],
        health.feed_day(),
        ROLES.features,
        args.output,
        trigger,
    )
    query.awaitTermination()


def stream_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream external predictions from a landing directory and track evaluation metrics for each run."""
    predictions_df = read_landing_stream(
        spark, args.input, TABLE_SCHEMAS["outside_predictions"]
    )
    labels_df = health.read_train(spark, args.tables)
    trigger = Pace(interval=args.every)
    monitors.monitor_prediction_scores(
        predictions_df, labels_df, ROLES, health.RUN_KEYS, args.output, pace=trigger
    ).awaitTermination()


def _holdout_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        "seed": args.seed,
        "valid_share": args.valid_share,
        "stratify": args.stratify,
    }


def build_parser() -> argparse.ArgumentParser:
    options = {
        "--seed": {
            "type": int,
            "default": SEED,
            "help": "the seed of splits, folds and shuffles",
        },
        "--valid-share": {
            "type": float,
            "default": VALIDATION_FRACTION,
            "help": "the share of the rows that is held out",
        },
        "--stratify": {
            "action": argparse.BooleanOptionalAction,
            "default": True,
            "help": "hold out every class alike",
        },
        "--table": {
            "choices": ["health_test", "health_feed"],
            "default": "health_test",
            "help": "what to score",
        },
        "--ratios": {
            "action": "store_const",
            "const": RATIOS,
            "default": (),
            "help": "add the ratio features",
        },
        "--top": {
            "type": int,
            "default": explanations.TOP_COLUMNS,
            "help": "how many columns to list per model",
        },
        "--models": {
            "choices": [
                "baselines",
                "weighted-baselines",
                "boosters",
                "boosters-with-ratios",
            ],
            "default": "boosters",
        },
        "--by-frequency": {
            "nargs": "+",
            "default": [health.MEAL],
            "help": "the nominals to code by frequency",
        },
        "--adjust-priors": {
            "action": "store_true",
            "help": "correct unweighted models for the class shares",
        },
        "--drop-incomplete": {
            "action": "store_true",
            "help": "first drop rows with a missing value",
        },
        "--drop-repeated": {"action": "store_true", "help": "then drop repeated rows"},
        "--model": {"required": True, "help": "the folder of a saved model"},
        "--tables": {"required": True, "help": "the folder of the health tables"},
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
    }
    split_flags = ["--seed", "--valid-share", "--stratify"]
    flags_by_job = {
        study: split_flags,
        submit: ["--seed"],
        load: [],
        profile: [],
        prepare: [*split_flags, "--drop-incomplete", "--drop-repeated"],
        compare: [*split_flags, "--models", "--adjust-priors"],
        importance: [*split_flags, "--ratios", "--top"],
        explain: [*split_flags, "--ratios"],
        train: [],
        score: ["--model", "--table"],
        train_survey: [*split_flags, "--by-frequency"],
        combine: [],
        stream_csv: ["--every"],
        stream_scores: ["--every", "--model"],
        stream_gaps: ["--every"],
        stream_metrics: ["--every", "--tables"],
    }
    parser = argparse.ArgumentParser(prog="evenkeel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, flags in flags_by_job.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write to")
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    spark = build_session()
    if (result_df := args.job(spark, args)) is not None:
        result_df.show(PREVIEW_ROWS, truncate=40)
        print(f"Published {VersionedOutput(spark, args.output).current()}")
