"""Reference SQL for the cleaning queries."""

from evenkeel.queries.shared_sql import (
    CLEAN_FEATURES,
    RECORDS_CTES,
    UNION_ALL,
    render_per_column,
)

_FEED_CTE = f"feed AS (SELECT id, revision, campus_id, observed_at, received_at, {CLEAN_FEATURES} FROM health_feed)"

COMPLETE_ROWS = f"WITH {RECORDS_CTES} SELECT * FROM train WHERE COLUMNS(*) IS NOT NULL"

DISTINCT_FEED_ROWS = f"WITH {_FEED_CTE} SELECT DISTINCT * FROM feed"

DISTINCT_RECORDS = f"""
WITH {RECORDS_CTES}
SELECT min(id) AS id, first(campus_id ORDER BY id) AS campus_id, * EXCLUDE (id, campus_id), count(*) AS n_copies
FROM train GROUP BY ALL
"""

_STEP_ROW_COUNTS = """
SELECT '{name}' AS dataset, (SELECT count(*) FROM {name}) AS n_all,
       (SELECT count(*) FROM {name} WHERE COLUMNS(*) IS NOT NULL) AS n_complete,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE COLUMNS(*) IS NOT NULL)) AS n_unique
"""

CLEANING_REPORT = f"""
WITH {RECORDS_CTES}, {_FEED_CTE},
step_sizes AS ({render_per_column(_STEP_ROW_COUNTS, ["train", "test", "feed"], UNION_ALL)}),
steps AS (
    SELECT dataset, 'missing' AS step, n_all AS rows_before, n_complete AS rows_after FROM step_sizes
    UNION ALL SELECT dataset, 'duplicate', n_complete, n_unique FROM step_sizes
)
SELECT *, 100 * (rows_before - rows_after) / nullif(rows_before, 0) AS pct_removed FROM steps
"""
