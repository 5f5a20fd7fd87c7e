"""Preparing text corpora for language-model training: extraction, filtering, dedup, tokens.

The operators share these rules unless their docstring says otherwise:

- They return one row per input row, repeated rows included, and no rows for an empty table.
- Texts of any length are read whole. Null counts as empty, and broken UTF-8 as U+FFFD.
- The input's other columns are carried along, nulls included. A column that has the name of a
  result column is replaced by it.

No operator changes the session. A job whose session does not come from ``build_session`` should
begin with ``frames.limit_arrow_batches``, as those in ``queries`` do.
"""
