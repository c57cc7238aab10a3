"""Reference SQL for the majority-class baseline, the only experiment that depends solely on class counts."""

from evenkeel.queries.shared_sql import scores_sql

MAJORITY_FOLD_SCORES = f"""
WITH dealt AS (
    SELECT health_condition AS truth, ((row_number() OVER (ORDER BY health_condition) - 1) % 5)::INT AS fold
    FROM health_train
),
training_counts AS (
    SELECT f.fold, d.truth, count(*) AS n FROM (SELECT DISTINCT fold FROM dealt) f JOIN dealt d ON d.fold <> f.fold
    GROUP BY ALL
),
majorities AS (SELECT fold, first(truth ORDER BY n DESC, truth) AS predicted FROM training_counts GROUP BY fold),
judged AS (SELECT * FROM dealt JOIN majorities USING (fold)),
{scores_sql("judged", "fold")}
SELECT * FROM majorities JOIN scores USING (fold)
"""
