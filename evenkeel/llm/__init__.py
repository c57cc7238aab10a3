"""Turn raw web pages and documents into training data for language models.

This package depends on the rest of the library, but not vice versa. Its operators follow
these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty string.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
  The spelling and phrase modules document their own stricter tokenization.
- An operator that adds columns overwrites input columns with the same names and preserves all others.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
  Inside ``tables.temporary_results`` they are all removed once the caller has written its output.
- Operators never modify the session. Jobs call ``batches.limit_batch_bytes`` once to limit Python worker memory.
"""
