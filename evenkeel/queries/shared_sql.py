"""Common table expressions (CTEs) shared by the reference SQL of several queries."""

from collections.abc import Iterable

from evenkeel.health import HEALTH_SCORES, MEASUREMENTS, ORDINAL_LEVELS, ROLES


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format ``template`` with each column's ``{name}`` and ``{position}``, and join the results."""
    return separator.join(
        template.format(name=name, position=index) for index, name in enumerate(columns)
    )


UNION_ALL = " UNION ALL "
# Select list of all thirteen features, with NaN converted to null.
CLEAN_FEATURES = ", ".join(
    [
        render_per_column("if(isnan({name}), NULL, {name}) AS {name}", MEASUREMENTS),
        *ROLES.text,
    ]
)
# Number of null features per row. Expects NaN to have been converted to null.
NULL_COUNT_EXPR = render_per_column("({name} IS NULL)::INT", ROLES.features, " + ")

_UNPIVOT_TEMPLATE = "SELECT dataset, id, health_condition, {position} AS slot, '{name}' AS feature, {name} AS v FROM records"
_ORDINAL_RANKS = [
    (name, level, rank)
    for name, levels in ORDINAL_LEVELS.items()
    for rank, level in enumerate(levels)
]

# The union of train and test, its features unpivoted to long format, and the training classes and folds.
RECORDS_CTES = f"""
datasets(dataset) AS (VALUES ('train'), ('test')),
measurements(slot, feature) AS (VALUES {render_per_column("({position}, '{name}')", MEASUREMENTS)}),
text_features(slot, feature) AS (VALUES {render_per_column("({position}, '{name}')", ROLES.text)}),
ranks(feature, v, rank) AS (VALUES {", ".join(map(str, _ORDINAL_RANKS))}),
health_scores(health_condition, score) AS (VALUES {", ".join(map(str, HEALTH_SCORES.items()))}),
train AS (SELECT id, campus_id, {CLEAN_FEATURES}, health_condition FROM health_train),
test AS (SELECT id, campus_id, {CLEAN_FEATURES} FROM health_test),
records AS (SELECT 'train' AS dataset, * FROM train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test),
sizes AS (SELECT dataset, count(id) AS n_rows FROM datasets LEFT JOIN records USING (dataset) GROUP BY ALL),
numbers AS ({render_per_column(_UNPIVOT_TEMPLATE, MEASUREMENTS, UNION_ALL)}),
texts AS ({render_per_column(_UNPIVOT_TEMPLATE, ROLES.text, UNION_ALL)}),
classes AS (
    SELECT health_condition, (row_number() OVER (ORDER BY health_condition) - 1)::INT AS label_code,
           count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS prior
    FROM health_train GROUP BY health_condition
),
waves AS (SELECT id, health_condition, study_wave AS fold FROM health_train LEFT JOIN campuses USING (campus_id)),
folds AS (SELECT DISTINCT fold FROM waves WHERE fold IS NOT NULL)
"""


def scores_sql(source: str, group_by: str) -> str:
    """Build the per-group ``tallies`` and ``scores`` CTEs for a table with ``truth`` and ``predicted`` columns."""
    return f"""
tallies AS (
    SELECT {group_by}, label, sum(hit) AS hits, sum(is_true) AS n_true, sum(1 - is_true) AS n_predicted
    FROM (
        SELECT {group_by}, truth AS label, (truth IS NOT DISTINCT FROM predicted)::INT AS hit, 1 AS is_true FROM {source}
        UNION ALL
        SELECT {group_by}, predicted, 0, 0 FROM {source} WHERE predicted IS NOT NULL
    )
    GROUP BY ALL
),
scores AS (
    SELECT {group_by}, sum(n_true)::BIGINT AS n_rows, sum(hits) / sum(n_true) AS accuracy,
           avg(hits / nullif(n_true, 0)) AS balanced_accuracy, avg(2 * hits / (n_true + n_predicted)) AS macro_f1
    FROM tallies GROUP BY ALL
)
"""


def stored_model_sql(source: str) -> str:
    """Build the ``scored`` CTE: the stored trees' prediction per id in a cleaned feature table. Requires WITH RECURSIVE."""
    numeric_expr = f"CASE n.feature {render_per_column("WHEN '{name}' THEN r.{name}", MEASUREMENTS, " ")} END"
    category_expr = f"CASE n.feature {render_per_column("WHEN '{name}' THEN r.{name}", ROLES.text, " ")} END"
    return f"""
walk(id, node_id) AS (
    SELECT id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0)) FROM {source}
    UNION ALL
    SELECT w.id, CASE
        WHEN {numeric_expr} IS NULL AND {category_expr} IS NULL THEN if(n.missing_left, n.left_id, n.right_id)
        WHEN {numeric_expr} <= n.threshold OR list_contains(n.left_levels, {category_expr}) THEN n.left_id
        ELSE n.right_id END
    FROM walk w JOIN tree_nodes n USING (node_id) JOIN {source} r USING (id)
    WHERE n.feature IS NOT NULL
),
class_margins AS (
    SELECT id, class_label, coalesce(sum(leaf_value), 0) AS margin,
           exp(margin) / sum(exp(margin)) OVER (PARTITION BY id) AS probability
    FROM walk JOIN tree_nodes USING (node_id) GROUP BY id, class_label
),
scored AS (
    SELECT id, list(margin ORDER BY class_label) AS margins, list(probability ORDER BY class_label) AS probabilities,
           first(class_label ORDER BY margin DESC, class_label) AS predicted
    FROM class_margins GROUP BY id
)
"""
