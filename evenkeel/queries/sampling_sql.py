"""Reference SQL for the fold and weight queries that involve no randomness."""

from evenkeel.queries.shared_sql import RECORDS_CTES

_FOLD_COUNTS_CTES = """
held AS (SELECT fold, health_condition, count(*) AS n FROM waves GROUP BY ALL),
fold_counts AS (
    SELECT fold, health_condition, n_rows - coalesce(n, 0) AS n_train, coalesce(n, 0) AS n_held
    FROM (SELECT *, unnest((SELECT list(fold) FROM folds)) AS fold FROM classes)
    LEFT JOIN held USING (fold, health_condition)
)
"""

FOLD_STABILITY = f"""
WITH {RECORDS_CTES}, {_FOLD_COUNTS_CTES},
shares AS (SELECT health_condition, 100 * n_held / sum(n_held) OVER (PARTITION BY fold) AS pct FROM fold_counts)
SELECT health_condition, count(pct)::INT AS n_folds, avg(pct) AS mean_pct, var_pop(pct) AS var_pct,
       stddev_pop(pct) AS std_pct, min(pct) AS min_pct, max(pct) AS max_pct
FROM classes LEFT JOIN shares USING (health_condition) GROUP BY health_condition
"""

FOLD_SPLIT_ROWS = """
SELECT id, campus_id, health_condition, study_wave AS fold, if(study_wave = 0, 'held_out', 'train') AS side
FROM health_train LEFT JOIN campuses USING (campus_id)
"""

CLASS_WEIGHTS = f"""
WITH {RECORDS_CTES}
SELECT health_condition, n_rows, prior, 1 / (prior * count(*) OVER ()) AS weight FROM classes
"""

SAMPLE_WEIGHTS = f"""
WITH {RECORDS_CTES},
weights AS (
    SELECT health_condition, 1 / (prior * count(*) OVER ()) AS balanced_weight,
           sum(n_rows) OVER () / (sqrt(n_rows) * sum(sqrt(n_rows)) OVER ()) AS custom_weight
    FROM classes
)
SELECT id, health_condition, balanced_weight, custom_weight FROM train JOIN weights USING (health_condition)
"""

FOLD_WEIGHTS = f"""
WITH {RECORDS_CTES}, {_FOLD_COUNTS_CTES}
SELECT *, if(n_train = 0, 1e-12, n_train / sum(n_train) OVER same_fold) AS prior,
       avg(nullif(n_train, 0)) OVER same_fold / nullif(n_train, 0) AS train_weight,
       avg(nullif(n_held, 0)) OVER same_fold / nullif(n_held, 0) AS eval_weight
FROM fold_counts WINDOW same_fold AS (PARTITION BY fold)
"""
