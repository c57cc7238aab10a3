"""Reference SQL for the feature queries."""

from collections.abc import Iterable

from evenkeel.health import MEASUREMENTS, NOMINALS, ORDINAL_LEVELS, ROLES
from evenkeel.queries.shared_sql import RECORDS_CTES, render_per_column


def _pivot_features_sql(feature_names: Iterable[str]) -> str:
    return render_per_column(
        "any_value(v) FILTER (feature = '{name}') AS {name}", feature_names
    )


# Parameters fitted on the training set, and the train and test values after each preprocessing step.
_PREPROCESSING_CTES = f"""
medians AS (
    SELECT feature, median(v) AS fill, bool_or(v IS NULL) AS has_gaps FROM numbers WHERE dataset = 'train' GROUP BY ALL
),
filled AS (
    SELECT dataset, id, 0 AS part, slot, feature, coalesce(v, fill) AS v FROM numbers LEFT JOIN medians USING (feature)
    UNION ALL
    SELECT dataset, id, 1, slot, feature, (v IS NULL)::INT FROM numbers JOIN medians USING (feature) WHERE has_gaps
),
scales AS (
    SELECT part, slot, feature, median(v) AS centre, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread
    FROM filled WHERE dataset = 'train' GROUP BY ALL
),
scaled AS (
    SELECT dataset, id, part, slot, feature, (v - centre) / if(spread < 1e-13, 1, spread) AS v
    FROM filled LEFT JOIN scales USING (part, slot, feature)
),
levels AS (SELECT slot, feature, v AS level, count(*) AS n FROM texts WHERE dataset = 'train' GROUP BY ALL),
modes AS (SELECT feature, first(level ORDER BY n DESC, level) AS fill FROM levels WHERE level IS NOT NULL GROUP BY ALL),
filled_texts AS (SELECT * REPLACE (coalesce(v, fill) AS v) FROM texts LEFT JOIN modes USING (feature)),
indicators AS (SELECT slot, feature, level FROM levels WHERE feature IN {NOMINALS}),
ordinals AS (SELECT slot, feature FROM text_features WHERE feature NOT IN {NOMINALS})
"""

MODEL_INPUTS = f"WITH {RECORDS_CTES} SELECT * EXCLUDE (campus_id) FROM records"

RATIO_FEATURES = f"""
WITH {RECORDS_CTES}
SELECT dataset, id, step_count / nullif(exercise_duration + 1e-5, 0) AS steps_per_minute,
       calorie_expenditure / nullif(step_count + 1e-5, 0) AS calories_per_step
FROM records
"""

RANK_CODED_ROWS = f"""
WITH {RECORDS_CTES},
ranked AS (SELECT id, health_condition, feature, rank AS v FROM texts LEFT JOIN ranks USING (feature, v))
SELECT id, {_pivot_features_sql(ORDINAL_LEVELS)}, score AS target_score
FROM ranked LEFT JOIN health_scores USING (health_condition) WHERE health_condition IS NOT NULL GROUP BY id, score
"""

LABEL_CODES = f"""
WITH {RECORDS_CTES}
SELECT id, label_code, health_condition AS decoded_label FROM train JOIN classes USING (health_condition)
"""

MEDIAN_FILLED = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
flags AS (SELECT dataset, id, list(v::INT ORDER BY slot) AS flags FROM filled WHERE part = 1 GROUP BY ALL)
SELECT dataset, id, {_pivot_features_sql(MEASUREMENTS)}, coalesce(any_value(flags), []) AS missing_flags
FROM filled LEFT JOIN flags USING (dataset, id) WHERE part = 0 GROUP BY dataset, id
"""

MODE_FILLED = f"WITH {RECORDS_CTES}, {_PREPROCESSING_CTES} SELECT dataset, id, {_pivot_features_sql(ROLES.text)} FROM filled_texts GROUP BY ALL"

ROBUST_SCALED = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES} SELECT dataset, id, {_pivot_features_sql(MEASUREMENTS)} FROM scaled WHERE part = 0 GROUP BY ALL
"""

ORDINAL_CODES = f"""
WITH {RECORDS_CTES},
ranked AS (SELECT dataset, id, feature, coalesce(rank, -1) AS v FROM texts LEFT JOIN ranks USING (feature, v))
SELECT dataset, id, {_pivot_features_sql(ORDINAL_LEVELS)} FROM ranked GROUP BY ALL
"""

ONE_HOT_LISTS = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
lists AS (
    SELECT dataset, id, feature,
           coalesce(list((v IS NOT DISTINCT FROM level)::INT ORDER BY level NULLS LAST) FILTER (n > 0), []) AS v
    FROM texts LEFT JOIN levels USING (feature) WHERE feature IN {NOMINALS} GROUP BY dataset, id, feature
)
SELECT dataset, id, {_pivot_features_sql(NOMINALS)} FROM lists GROUP BY ALL
"""

_FEATURE_LISTS = """
SELECT dataset, id, list(v ORDER BY part, slot, level NULLS LAST) AS features FROM entries GROUP BY ALL
"""

BASELINE_MATRIX = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
entries AS (
    SELECT dataset, id, part, slot, NULL AS level, v FROM scaled WHERE v IS NOT NULL
    UNION ALL
    SELECT dataset, id, 2, slot, NULL, coalesce(rank, -1)
    FROM filled_texts JOIN ordinals USING (slot, feature) LEFT JOIN ranks USING (feature, v) WHERE fill IS NOT NULL
    UNION ALL
    SELECT dataset, id, 3, slot, level, (v = level)::INT
    FROM filled_texts JOIN indicators USING (slot, feature) WHERE level IS NOT NULL
)
{_FEATURE_LISTS}
"""

TREE_MATRIX = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
entries AS (
    SELECT dataset, id, 2 AS part, slot, NULL AS level, v FROM numbers
    UNION ALL
    SELECT dataset, id, 0, slot, NULL, coalesce(rank, -1)
    FROM texts JOIN ordinals USING (slot, feature) LEFT JOIN ranks USING (feature, v)
    UNION ALL
    SELECT dataset, id, 1, slot, level, (v IS NOT DISTINCT FROM level)::INT
    FROM texts JOIN indicators USING (slot, feature)
)
{_FEATURE_LISTS}
"""

CHAINED_MATRIX = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
unscaled AS (
    SELECT dataset, id, 0 AS part, slot, v FROM numbers WHERE slot < 3
    UNION ALL
    SELECT dataset, id, 2, slot, coalesce(rank, -1)
    FROM filled_texts JOIN ordinals USING (slot, feature) LEFT JOIN ranks USING (feature, v)
),
spreads AS (
    SELECT part, slot, median(v) AS centre, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS spread
    FROM unscaled WHERE dataset = 'train' GROUP BY ALL
),
entries AS (
    SELECT dataset, id, part, slot, NULL AS level, (v - centre) / if(spread < 1e-13, 1, spread) AS v
    FROM unscaled LEFT JOIN spreads USING (part, slot)
    UNION ALL
    SELECT dataset, id, 1, slot, NULL, v FROM filled WHERE part = 0 AND slot IN (3, 4)
    UNION ALL
    SELECT dataset, id, 3, slot, level, (v IS NOT DISTINCT FROM level)::INT
    FROM filled_texts JOIN indicators USING (slot, feature) WHERE level IS NOT NULL OR fill IS NULL
    UNION ALL
    SELECT dataset, id, 4, slot, NULL, v FROM numbers WHERE slot > 4
)
{_FEATURE_LISTS}
"""

FEATURE_NAMES = f"""
WITH {RECORDS_CTES}, {_PREPROCESSING_CTES},
entries(recipe, part, slot, level, feature, column_name) AS (
    SELECT 'baseline', part, slot, NULL, feature, if(part = 0, 'num__', 'num__missingindicator_') || feature
    FROM scales WHERE centre IS NOT NULL
    UNION ALL SELECT 'baseline', 2, slot, NULL, feature, 'ord__' || feature FROM ordinals JOIN modes USING (feature)
    UNION ALL SELECT 'baseline', 3, slot, level, feature, 'cat__' || feature || '_' || level
    FROM indicators WHERE level IS NOT NULL
    UNION ALL SELECT 'tree', 0, slot, NULL, feature, 'ord__' || feature FROM ordinals
    UNION ALL SELECT 'tree', 1, slot, level, feature, 'cat__' || feature || '_' || coalesce(level, 'nan')
    FROM indicators
    UNION ALL SELECT 'tree', 2, slot, NULL, feature, 'remainder__' || feature FROM measurements
)
SELECT recipe, (row_number() OVER (PARTITION BY recipe ORDER BY part, slot, level NULLS LAST) - 1)::INT AS position,
       feature, column_name
FROM entries
"""

STATE_BY_FOLD = f"""
WITH {RECORDS_CTES},
training AS (SELECT id, f.fold FROM waves w JOIN folds f ON w.fold IS DISTINCT FROM f.fold),
fold_numbers AS (
    SELECT fold, feature, v, median(v) OVER (PARTITION BY fold, feature) AS fill
    FROM numbers JOIN training USING (id) WHERE dataset = 'train'
),
fold_levels AS (
    SELECT fold, feature, v, count(*) AS n FROM texts JOIN training USING (id) WHERE dataset = 'train' GROUP BY ALL
),
spreads AS (
    SELECT fold, feature, bool_or(v IS NULL) AS has_gaps, fill,
           quantile_cont(coalesce(v, fill), 0.75) - quantile_cont(coalesce(v, fill), 0.25) AS spread
    FROM fold_numbers GROUP BY ALL
)
SELECT fold, feature, has_gaps, fill AS fill_value, if(spread < 1e-13, 1, spread) AS scale,
       NULL::TEXT AS fill_level, NULL::BIGINT AS n_levels
FROM spreads
UNION ALL
SELECT fold, feature, bool_or(v IS NULL), NULL, NULL, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL), count(v)
FROM fold_levels GROUP BY fold, feature
"""
