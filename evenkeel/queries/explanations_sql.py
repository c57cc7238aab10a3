"""Reference SQL for the stored model's predictions, computed by recursive tree traversal."""

from evenkeel.queries.shared_sql import RECORDS_CTES, stored_model_sql

STORED_MODEL_SCORES = (
    f"WITH RECURSIVE {RECORDS_CTES}, {stored_model_sql('test')} SELECT * FROM scored"
)
