"""Reference SQL for the queries that evaluate external predictions."""

from evenkeel.queries.shared_sql import NULL_COUNT_EXPR, RECORDS_CTES, scores_sql

_LABELLED_PREDICTIONS_CTES = f"""
{RECORDS_CTES},
handed_in AS (
    SELECT DISTINCT *, coalesce(
        len(probabilities) = (SELECT count(*) FROM classes)
        AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = len(probabilities)
        AND list_max(probabilities) > 0, false) AS is_usable
    FROM outside_predictions
),
judged AS (
    SELECT handed_in.*, campus_id, health_condition AS truth, {NULL_COUNT_EXPR} AS n_missing
    FROM handed_in JOIN train USING (id)
)
"""
_RUN_SCORES_CTES = (
    f"{_LABELLED_PREDICTIONS_CTES}, {scores_sql('judged', 'experiment, model')}"
)
_FOLD_SCORES_CTES = f"""
{_LABELLED_PREDICTIONS_CTES}, {scores_sql("judged", "experiment, model, fold")},
fold_scores AS (UNPIVOT scores ON balanced_accuracy, macro_f1 INTO NAME metric VALUE score)
"""

PREDICTION_SCORES = f"WITH {_RUN_SCORES_CTES} SELECT * FROM scores"

CLASS_RECALL = f"""
WITH {_RUN_SCORES_CTES},
listed AS (SELECT experiment, model, unnest((SELECT list(health_condition) FROM classes)) AS label FROM scores)
SELECT experiment, model, label AS health_condition, coalesce(hits, 0)::BIGINT AS true_positives,
       coalesce(n_true - hits, 0)::BIGINT AS false_negatives, coalesce(hits / nullif(n_true, 0), 0) AS recall
FROM listed LEFT JOIN tallies USING (experiment, model, label)
"""

CONFUSION_MATRIX = f"""
WITH {_RUN_SCORES_CTES},
grid AS (
    SELECT experiment, model, a.label AS truth, b.label AS predicted, a.n_true
    FROM tallies a JOIN tallies b USING (experiment, model)
)
SELECT experiment, model, truth AS true_label, predicted AS predicted_label, count(id) AS n_rows,
       coalesce(count(id) / nullif(any_value(n_true), 0), 0) AS share
FROM grid LEFT JOIN judged USING (experiment, model, truth, predicted) GROUP BY ALL
"""

MISCLASSIFIED_ROWS = f"""
WITH {_LABELLED_PREDICTIONS_CTES}
SELECT experiment, model, id, truth AS health_condition, predicted, n_missing
FROM judged WHERE truth IS DISTINCT FROM predicted
"""

SCORES_BY_CAMPUS = f"""
WITH {_LABELLED_PREDICTIONS_CTES}, {scores_sql("judged", "experiment, model, campus_id")}
SELECT * FROM scores WHERE campus_id IS NOT NULL
"""

SWAPPED_LABEL_SCORES = f"""
WITH {RECORDS_CTES},
swapped AS (
    SELECT 1 AS whole, label_code AS truth,
           CASE label_code WHEN 0 THEN 0 WHEN 2 THEN 1 ELSE label_code + 1 END AS predicted
    FROM train JOIN classes USING (health_condition)
),
{scores_sql("swapped", "whole")}
SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(accuracy), 0) AS accuracy,
       coalesce(max(balanced_accuracy), 0) AS balanced_accuracy, coalesce(max(macro_f1), 0) AS macro_f1
FROM scores
"""

FOLD_SCORE_SUMMARY = f"""
WITH {_FOLD_SCORES_CTES}
SELECT experiment, model, metric, count(*)::INT AS n_folds, avg(score) AS mean_score,
       stddev_pop(score) AS std_score, var_pop(score) AS var_score
FROM fold_scores GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""
WITH {_FOLD_SCORES_CTES},
means AS (
    SELECT experiment, model, avg(balanced_accuracy) AS balanced_accuracy, avg(macro_f1) AS macro_f1
    FROM scores GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY experiment ORDER BY round(balanced_accuracy, 12) DESC, model))::INT AS place
FROM means
"""

EXPERIMENT_GAINS = f"""
WITH {_FOLD_SCORES_CTES}
SELECT model, metric, avg(score) FILTER (experiment = 'raw') AS raw_score,
       avg(score) FILTER (experiment = 'ratios') AS ratio_score, ratio_score - raw_score AS gain
FROM fold_scores WHERE experiment IN ('raw', 'ratios') GROUP BY model, metric
"""

WORST_RECALL_AND_LOG_LOSS = f"""
WITH {_RUN_SCORES_CTES}
SELECT experiment, model, 'worst_recall' AS metric, min(hits / nullif(n_true, 0)) AS score, 0::BIGINT AS n_invalid
FROM tallies GROUP BY experiment, model
UNION ALL
SELECT experiment, model, 'log_loss',
       CASE WHEN bool_and(is_usable) THEN avg(-ln(greatest(probabilities[label_code + 1], 1e-15))) END,
       count(*) FILTER (NOT is_usable)
FROM judged JOIN classes ON truth = health_condition GROUP BY experiment, model
"""

PRIOR_ADJUSTED_PREDICTIONS = f"""
WITH {_LABELLED_PREDICTIONS_CTES},
entries AS (
    SELECT experiment, model, id, unnest(probabilities) AS p, generate_subscripts(probabilities, 1) - 1 AS label_code
    FROM handed_in WHERE is_usable
),
ratios AS (
    SELECT *, p / (prior + 1e-12) AS ratio, ratio / sum(ratio) OVER (PARTITION BY experiment, model, id) AS share
    FROM entries JOIN classes USING (label_code)
),
adjusted AS (
    SELECT experiment, model, id, list(share ORDER BY label_code) AS adjusted_probabilities,
           first(label_code ORDER BY ratio DESC, label_code) AS adjusted_code,
           first(health_condition ORDER BY ratio DESC, label_code) AS adjusted_label
    FROM ratios GROUP BY ALL
)
SELECT experiment, model, id, adjusted_probabilities, adjusted_code, adjusted_label
FROM handed_in LEFT JOIN adjusted USING (experiment, model, id)
"""
