"""Reference SQL for the profiling queries."""

from evenkeel.health import NOMINALS, ORDINAL_LEVELS
from evenkeel.queries.shared_sql import NULL_COUNT_EXPR, RECORDS_CTES

HEAD_ROWS = f"""
WITH {RECORDS_CTES}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY id))::INT AS row_no, * EXCLUDE (dataset)
FROM records QUALIFY row_no <= 5
"""

_PRESENCE = f"""
table_columns(position, column_name, data_type, role) AS (
    VALUES (0, 'id', 'bigint', 'key'), (1, 'campus_id', 'bigint', 'key'), (15, 'health_condition', 'string', 'target')
    UNION ALL SELECT 2 + slot, feature, 'double', 'numeric' FROM measurements
    UNION ALL SELECT 9 + slot, feature, 'string', if(feature IN {NOMINALS}, 'nominal', 'ordinal') FROM text_features
),
counted AS (
    UNPIVOT (
        SELECT dataset, count(COLUMNS(* EXCLUDE (dataset))) FROM datasets LEFT JOIN records USING (dataset)
        GROUP BY dataset
    ) ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE n_present
),
presence AS (
    SELECT * FROM counted JOIN table_columns USING (column_name) JOIN sizes USING (dataset)
    WHERE dataset = 'train' OR role <> 'target'
)
"""

COLUMN_INFO = f"""
WITH {RECORDS_CTES}, {_PRESENCE}
SELECT dataset, column_name, position, data_type, role, n_rows, n_present FROM presence
"""

MISSING_BY_COLUMN = f"""
WITH {RECORDS_CTES}, {_PRESENCE}
SELECT dataset, column_name, n_rows - n_present AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS pct_missing, 100 - pct_missing AS pct_present
FROM presence WHERE column_name <> 'id'
"""

MISSING_OVERALL = f"""
WITH {RECORDS_CTES}, gaps AS (SELECT dataset, {NULL_COUNT_EXPR} AS n FROM records)
SELECT dataset, count(n) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_missing, count(nullif(n, 0)) AS n_incomplete,
       sum(n) / (count(n) + sum(n)) AS chart_share, sum(n) / (13 * count(n)) AS cell_share
FROM datasets LEFT JOIN gaps USING (dataset) GROUP BY dataset
"""

DESCRIBE_NUMERIC = f"""
WITH {RECORDS_CTES}, listed AS (SELECT unnest(['train', 'test']) AS dataset, feature FROM measurements)
SELECT dataset, feature, count(v) AS n_present, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
FROM listed LEFT JOIN numbers USING (dataset, feature) GROUP BY dataset, feature
"""

CLASS_DISTRIBUTION = f"WITH {RECORDS_CTES} SELECT health_condition, label_code, n_rows, 100 * prior AS pct FROM classes"

_FENCED = """
boxes AS (
    SELECT feature, health_condition, count(v) AS n_present,
           quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3
    FROM numbers WHERE dataset = 'train' GROUP BY ALL
),
fenced AS (
    SELECT *, CASE WHEN v < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                   WHEN v > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM numbers JOIN boxes USING (feature, health_condition) WHERE v IS NOT NULL
)
"""

BOX_STATS_BY_CLASS = f"""
WITH {RECORDS_CTES}, {_FENCED}
SELECT feature, health_condition, n_present, q1, median, q3,
       least(q1, min(v) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(v) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS n_below, count(*) FILTER (side = 'high') AS n_above
FROM fenced GROUP BY feature, health_condition, n_present, q1, median, q3
"""

BOX_OUTLIERS = f"""
WITH {RECORDS_CTES}, {_FENCED}
SELECT id, feature, health_condition, v AS feature_value, side FROM fenced WHERE side IS NOT NULL
"""

_CORRELATIONS = """
coded AS (
    SELECT id, feature, v FROM numbers WHERE dataset = 'train' AND v IS NOT NULL
    UNION ALL SELECT id, feature, rank FROM texts JOIN ranks USING (feature, v) WHERE dataset = 'train'
    UNION ALL SELECT id, 'health_condition', score FROM train JOIN health_scores USING (health_condition)
),
coded_names AS (SELECT feature FROM measurements UNION SELECT feature FROM ranks UNION SELECT 'health_condition'),
name_pairs AS (
    SELECT feature AS column_a, unnest((SELECT list(feature) FROM coded_names)) AS column_b FROM coded_names
),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
    FROM coded a JOIN coded b USING (id) GROUP BY ALL
),
correlations AS (
    SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, r
    FROM name_pairs LEFT JOIN measured USING (column_a, column_b)
)
"""

CORRELATION_MATRIX = f"WITH {RECORDS_CTES}, {_CORRELATIONS} SELECT * FROM correlations"

TARGET_CORRELATION_RANK = f"""
WITH {RECORDS_CTES}, {_CORRELATIONS}
SELECT column_a AS column_name, n_pairs, r,
       (row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, column_a))::INT AS place
FROM correlations WHERE column_b = 'health_condition'
"""

NUMERIC_HISTOGRAM = f"""
WITH {RECORDS_CTES},
ranges AS (
    SELECT dataset, feature, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM numbers WHERE v IS NOT NULL GROUP BY ALL
),
binned AS (
    SELECT dataset, feature, least(24, floor((25 * (v - lo)) / (hi - lo)))::INT AS bin, count(*) AS n
    FROM numbers JOIN ranges USING (dataset, feature) WHERE v IS NOT NULL GROUP BY ALL
)
SELECT dataset, feature, bin, lo + bin * (hi - lo) / 25 AS bin_low, lo + (bin + 1) * (hi - lo) / 25 AS bin_high,
       coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(25))::INT AS bin FROM ranges) LEFT JOIN binned USING (dataset, feature, bin)
"""

NUMERIC_DENSITY = f"""
WITH {RECORDS_CTES},
curves AS (
    SELECT dataset, feature, min(v) AS lo, max(v) AS hi, count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h
    FROM numbers GROUP BY ALL HAVING lo < hi
),
points AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM curves)),
heights AS (
    SELECT dataset, feature, point, x, n * (hi - lo) / 25 AS bin_area,
           avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN numbers USING (dataset, feature) GROUP BY ALL
)
SELECT dataset, feature, point, x, if(height < 1e-15, 0, height) AS density, density * bin_area AS scaled_count
FROM heights
"""

_SIDE_COUNTS = "count(*) FILTER (dataset = 'train') AS train_n, count(*) FILTER (dataset = 'test') AS test_n"
_TRAIN_SHARE = "train_n / (SELECT nullif(count(*), 0) FROM train)"
_TEST_SHARE = "test_n / (SELECT nullif(count(*), 0) FROM test)"

NOMINAL_PROPORTIONS = f"""
WITH {RECORDS_CTES},
levels AS (
    SELECT feature, v AS level, {_SIDE_COUNTS} FROM texts WHERE v IS NOT NULL AND feature IN {NOMINALS} GROUP BY ALL
)
SELECT *, {_TRAIN_SHARE} AS train_share, {_TEST_SHARE} AS test_share,
       train_n / nullif(sum(train_n) OVER (PARTITION BY feature), 0) AS train_present_share,
       test_n / nullif(sum(test_n) OVER (PARTITION BY feature), 0) AS test_present_share
FROM levels
"""

ORDINAL_PROPORTIONS = f"""
WITH {RECORDS_CTES},
buckets AS (SELECT * FROM ranks UNION ALL SELECT unnest({list(ORDINAL_LEVELS)}), NULL, 3),
counted AS (
    SELECT b.feature, rank AS position, coalesce(b.v, 'nan') AS level, {_SIDE_COUNTS}
    FROM buckets b LEFT JOIN texts t ON b.feature = t.feature AND b.v IS NOT DISTINCT FROM t.v GROUP BY ALL
)
SELECT feature, position, level, {_TRAIN_SHARE} AS train_share, {_TEST_SHARE} AS test_share FROM counted
"""

TRAIN_TEST_DRIFT = f"""
WITH {RECORDS_CTES},
ranges AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM numbers GROUP BY ALL),
placed AS (
    SELECT dataset, feature, v AS bucket FROM texts
    UNION ALL
    SELECT dataset, feature,
           CASE WHEN v IS NULL THEN NULL WHEN lo = hi THEN 0
                ELSE least(24, floor((25 * (v - lo)) / (hi - lo))) END::INT::TEXT
    FROM numbers JOIN ranges USING (feature)
),
buckets AS (SELECT feature, bucket, {_SIDE_COUNTS} FROM placed GROUP BY ALL)
SELECT feature, count(train_n) AS n_buckets, sum(abs({_TRAIN_SHARE} - {_TEST_SHARE})) / 2 AS distance
FROM (FROM measurements UNION ALL FROM text_features) LEFT JOIN buckets USING (feature) GROUP BY feature
"""

FEATURE_OVERVIEW = f"""
WITH {RECORDS_CTES}, {_PRESENCE}, {_CORRELATIONS},
levels AS (SELECT dataset, feature, v, count(*) AS n FROM texts WHERE v IS NOT NULL GROUP BY ALL),
described AS (
    SELECT dataset, feature AS column_name, count(DISTINCT v) AS n_values, avg(v) AS mean, median(v) AS median
    FROM numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT dataset, feature AS column_name, count(*) AS n_values, first(v ORDER BY n DESC, v) AS top_level
    FROM levels GROUP BY ALL
)
SELECT dataset, column_name AS feature, n_rows, n_rows - n_present AS n_missing, coalesce(n_values, 0) AS n_distinct,
       mean, median, top_level, r AS target_r
FROM presence
LEFT JOIN described USING (dataset, column_name)
LEFT JOIN correlations ON dataset = 'train' AND column_a = column_name AND column_b = 'health_condition'
WHERE role NOT IN ('key', 'target')
"""
