"""Reference SQL for the CSV queries, computed from the archived raw lines."""

from evenkeel.health import MEASUREMENTS, ORDINAL_LEVELS, ROLES, TARGET
from evenkeel.queries.shared_sql import (
    RECORDS_CTES,
    render_per_column,
    stored_model_sql,
)
from evenkeel.sources.csv_files import GAP_TOKENS

# Parse each data line into fields keyed by column name and assign it a validation status.
CSV_LINES_CTES = f"""
split AS (
    SELECT line_id, dataset, file_name, line_no, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines WHERE line_text <> ''
),
headers AS (SELECT DISTINCT dataset, fields AS names FROM split WHERE line_no = 1),
data_lines AS (SELECT *, len(fields) = len(names) AS fits FROM split JOIN headers USING (dataset) WHERE line_no > 1),
cells AS (
    SELECT line_id, dataset, column_name, field,
           if(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(trim(field) AS BIGINT), NULL) AS whole,
           if(regexp_full_match(field, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(trim(field) AS DOUBLE)), try_cast(trim(field) AS DOUBLE), NULL) AS number
    FROM (SELECT line_id, dataset, unnest(names) AS column_name, unnest(fields) AS field FROM data_lines WHERE fits)
    WHERE field NOT IN {GAP_TOKENS}
),
statuses AS (
    SELECT line_id, dataset, file_name, max(whole) FILTER (column_name = 'id') AS key, CASE
        WHEN NOT fits THEN 'bad_shape'
        WHEN key IS NULL THEN 'bad_id'
        WHEN bool_or(column_name IN {MEASUREMENTS} AND number IS NULL) THEN 'bad_number'
        WHEN dataset = 'train' AND NOT bool_or(column_name = 'health_condition') THEN 'no_label'
        ELSE 'ok' END AS status
    FROM data_lines LEFT JOIN cells USING (line_id, dataset) GROUP BY line_id, dataset, file_name, fits
)
"""

TYPED_LINES = f"""
WITH {CSV_LINES_CTES}
SELECT s.dataset, file_name, status, if(status = 'ok', key, NULL) AS id,
       {render_per_column("max(number) FILTER (column_name = '{name}') AS {name}", MEASUREMENTS)},
       {render_per_column("max(field) FILTER (column_name = '{name}') AS {name}", [*ROLES.text, TARGET])}
FROM statuses s LEFT JOIN cells c ON s.line_id = c.line_id AND status = 'ok'
GROUP BY s.line_id, s.dataset, file_name, status, key
"""

INFERRED_SCHEMA = f"""
WITH {CSV_LINES_CTES},
listed AS (
    SELECT dataset, (generate_subscripts(names, 1) - 1)::INT AS position, unnest(names) AS column_name FROM headers
),
counted AS (
    SELECT dataset, position, column_name, count(field) AS n_present, count(field) - count(number) AS n_not_number,
           count(whole) AS n_whole
    FROM listed LEFT JOIN cells USING (dataset, column_name) GROUP BY ALL
)
SELECT dataset, position, column_name,
       CASE WHEN n_not_number > 0 THEN 'string' WHEN n_whole = n_present AND n_present > 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'health_condition' THEN 'target'
            WHEN column_name IN {tuple(ORDINAL_LEVELS)} THEN 'ordinal'
            WHEN n_not_number > 0 THEN 'nominal' ELSE 'numeric' END AS role,
       n_present, n_not_number
FROM counted
"""

FILLED_SUBMISSION = f"""
WITH RECURSIVE {RECORDS_CTES}, {stored_model_sql("test")}
SELECT id, predicted AS health_condition FROM submission_template LEFT JOIN scored USING (id)
"""
