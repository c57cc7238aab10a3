"""Small test tables that cover edge cases. All records and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.execution import create_local_dataframe
from evenkeel.health import ROLES, TABLE_SCHEMAS, TARGET
from evenkeel.roles import ColumnRoles

NAN = math.nan
LONG_LEVEL = 'other: "noodles", ' * 300

# Includes constant, all-missing, mostly missing and near-constant columns.
TRAIN_VALUES = {
    "campus_id": [1, 1, 1, 2, 3, 99, None],
    "sleep_duration": [4.5, 6.0, 6.5, 7.25, 8.0, 70.0, 0.0, None, NAN],
    "heart_rate": [0.1],
    "bmi": [None, NAN],
    "calorie_expenditure": [None, None, None, NAN, NAN, 1800.0, 2400.5],
    "step_count": [0.0, -1e-5, 1000.0, 12345.0, 12345.5, 12346.0, -3.0, None],
    "exercise_duration": [0.0, 0.0, 0.0, 30.0, 45.5],
    "water_intake": [1000 + step / 1024 for step in range(40)] + [None] * 15,
    "sleep_quality": ["poor", "average", "good", "Good", "poor ", None],
    "physical_activity_level": [None],
    "stress_level": ["low", "high", "severe", "severe", "severe", "", "nan", None],
    "diet_type": [
        "mixed",
        "Mixed",
        "nan",
        "None",
        "",
        "low.fat",
        "vég",
        "vég",
        LONG_LEVEL,
        None,
    ],
    "smoking_alcohol": ["neither", "both", "back`tick", "～", "\U0001f37a"],
    "gender": [None],
}
TEST_VALUES = {
    **TRAIN_VALUES,
    "heart_rate": [0.1, 61.0, None],
    "bmi": [22.5, 31.0, NAN],
    "physical_activity_level": ["active", None],
    "smoking_alcohol": ["neither", "vaping", None],
    "gender": ["female", None],
}
PREDICTED_LABELS = ["at-risk", "at-risk", "fit", "unhealthy", "Fit", None]
VALID_PROBABILITIES = [[0.1, 0.2, 0.3, 0.4], [0.25] * 4, [0.0, 1.0, 0.0, 0.0]]
INVALID_PROBABILITIES = [
    None,
    [0.5, 0.5],
    [0.0] * 4,
    [0.1, 1.2, 0.0, 0.0],
    [0.1, None, 0.2, 0.3],
    [0.1, NAN, 0.2, 0.3],
]

FEATURE_HEADER = ",".join(ROLES.features)
CSV_FILES = {
    ("train", "train_a.csv"): [
        f"id,{TARGET},{FEATURE_HEADER}",
        "1,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "1,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "",
        '" +2 ","fit", 21.5 ,2.1e3,.5,5.,-1E-2,NA,"",#N/A N/A, NA ,"a ""b"", c",back\\slash,None,""""',
        "3,fit,7.5",
        "4,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female,extra",
        ",fit,2 cups,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "#N/A,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "5.0,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "9223372036854775808,fit,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        '6,,"7,5",60,22,2000,9000,30,2,good,active,low,mixed,neither,female',
        "7,fit,1e999,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "8,fit,7.5,Infinity,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        "9,fit,7.5,60,22d,2000,9000,30,2,good,active,low,mixed,neither,female",
        "10,null,7.5,60,22,2000,9000,30,2,good,active,low,mixed,neither,female",
        f"id,{TARGET},{FEATURE_HEADER}",
        "-9223372036854775808, at-risk ,,,,,,,,,,,,,",
    ],
    ("train", "007"): [f"id,{TARGET},{FEATURE_HEADER}"],
    ("test", "test.csv"): [
        f"{FEATURE_HEADER},id",
        "7,,,,9000,30,2,good,active,low,其他,neither,female,11",
    ],
    ("template", "template.csv"): [
        f"id,{TARGET}",
        "11,at-risk",
        "11,at-risk",
        "12,",
        "13",
        ",",
        '""',
    ],
}


def awkward_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def sample_record(values: dict) -> dict:
        return {name: rng.choice(options) for name, options in values.items()}

    labels = ["at-risk"] * 44 + ["fit"] * 9 + ["unhealthy"] * 6 + ["Zonked"] * 2
    train = [
        {"id": 3 * i - 20, **sample_record(TRAIN_VALUES), TARGET: label}
        for i, label in enumerate(labels)
    ]
    train += [{**train[0], "id": 1000 + i, "campus_id": None} for i in range(30)]
    train += [{**train[1], "id": 2000, TARGET: "fit"}]
    rng.shuffle(train)
    test = [{"id": i, **sample_record(TEST_VALUES)} for i in range(25)] + [
        {"id": 2**62}
    ]

    feed = []
    for i in range(40):
        received_at = datetime(2025, 9, 1, 23, 30) + timedelta(hours=5 * i)
        observed_at = rng.choice(
            [None, received_at - timedelta(days=19), received_at + timedelta(hours=1)]
        )
        metadata = {
            "id": i % 25,
            "revision": 3 - i // 25,
            "observed_at": observed_at,
            "received_at": received_at,
        }
        feed += [{**metadata, **sample_record(TEST_VALUES)}] * (1 + i % 3)

    predictions = [
        {
            "id": row["id"],
            "experiment": experiment,
            "model": model,
            "fold": rng.randrange(n_folds),
            "predicted": rng.choice(label_options),
            "probabilities": rng.choice(probability_options),
        }
        for experiment, model, n_folds, label_options, probability_options, rows in [
            ("raw", "ash", 5, PREDICTED_LABELS, VALID_PROBABILITIES, train),
            (
                "ratios",
                "ash",
                3,
                PREDICTED_LABELS,
                VALID_PROBABILITIES + INVALID_PROBABILITIES,
                train[:50] + [{"id": -1}],
            ),
            ("raw", "mute", 1, [None], INVALID_PROBABILITIES, train[:4]),
            ("other", "oak", 2, ["fit"], VALID_PROBABILITIES, train[:20]),
            ("ratios", "stray", 1, PREDICTED_LABELS, VALID_PROBABILITIES, [{"id": -1}]),
        ]
        for row in rows
    ]
    return {
        "health_train": train,
        "health_test": test,
        "health_feed": feed,
        "submission_template": [{"id": i, TARGET: "at-risk"} for i in range(30, 2, -1)],
        "csv_lines": csv_lines(CSV_FILES),
        "outside_predictions": predictions + predictions[:1] * 60 + predictions[::7],
        "campuses": [
            {"campus_id": i, "campus_name": "site", "study_wave": wave}
            for i, wave in enumerate([4, 0, 2, 2])
        ],
        "tree_nodes": tree_nodes(),
    }


def empty_tables() -> dict[str, list[dict]]:
    """Return tables that are empty except for the campuses, the stored model and the CSV headers."""
    static_tables = {
        name: rows
        for name, rows in awkward_tables().items()
        if name in ("campuses", "tree_nodes")
    }
    headers = csv_lines({file: lines[:1] for file, lines in CSV_FILES.items()})
    return {**dict.fromkeys(TABLE_SCHEMAS, []), **static_tables, "csv_lines": headers}


def csv_lines(files: dict[tuple[str, str], list[str]]) -> list[dict]:
    lines = [
        {"dataset": dataset, "file_name": name, "line_no": line_no, "line_text": text}
        for (dataset, name), texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, **line} for line_id, line in enumerate(reversed(lines))
    ]


def tree_nodes() -> list[dict]:
    """Generate random trees over a small feature set, so a path often splits on the same feature more than once."""
    rng, nodes = random.Random(3), []

    def build_subtree(tree: dict, depth: int, cover: int) -> int:
        node = {**tree, "node_id": len(nodes), "node_depth": depth, "cover": cover}
        nodes.append(node)
        if depth == tree["tree_id"] % 5 or cover < 2:
            node["leaf_value"] = rng.uniform(-1, 1)
            return node["node_id"]
        feature = rng.choice(
            ["sleep_duration", "bmi", "step_count", "stress_level", "diet_type"]
        )
        non_missing = [
            value
            for value in TEST_VALUES[feature]
            if value is not None and value is not NAN
        ]
        split = (
            {"threshold": rng.choice(non_missing)}
            if feature in ROLES.numeric
            else {"left_levels": non_missing[::2]}
        )
        left_cover = rng.randrange(1, cover)
        node.update(split, feature=feature, missing_left=rng.random() < 0.5)
        node.update(
            left_id=build_subtree(tree, depth + 1, left_cover),
            right_id=build_subtree(tree, depth + 1, cover - left_cover),
        )
        return node["node_id"]

    for tree_id, label in enumerate(["unhealthy", "at-risk", "fit"] * 3):
        build_subtree({"tree_id": tree_id, "class_label": label}, 0, 500)
    return nodes


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


# A table from an unrelated domain, used to check that the operators do not depend on the health schema.
MACHINE_ROLES = ColumnRoles(
    ("serial",),
    "state",
    ("heat", "noise.level"),
    {"wear": ("new", "used", "worn")},
    ("make",),
)


def make_machine_records(
    spark: SparkSession, n_rows: int = 600, seed: int = 0
) -> DataFrame:
    """Generate machine records whose state depends on heat, wear and missing heat readings, with some label noise."""
    rng, rows = random.Random(seed), []
    for serial in range(n_rows):
        heat = rng.choice([None, NAN, *map(float, range(30))])
        wear = rng.choice(["new", "new", "used", "worn", "rusty", None])
        state = (
            "broken"
            if heat is None or heat is NAN
            else "hot" if heat > 20 and wear != "new" else "sound"
        )
        if rng.random() < 0.04:
            state = rng.choice(["broken", "hot", "sound"])
        noise = rng.choice([None, *[step / 4 for step in range(20)]])
        rows.append(
            (serial, heat, noise, wear, rng.choice(["ace", "Ace", "b.c", None]), state)
        )
    schema = "serial bigint, heat double, `noise.level` double, wear string, make string, state string"
    return create_local_dataframe(spark, rows, schema)
