"""Text preprocessing for language-model training: filtering, deduplication, secret scanning, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The following rules
apply to all operators; each operator's docstring lists any others.

- Null text is treated as empty. Texts are never split across tasks, so a task needs memory for its longest text.
- Each row is one document. IDs should be unique, but null or duplicate IDs are passed through unchanged, and repeated
  rows count as duplicates of each other.
- Other columns are ignored, regardless of their names. Functions that filter or rewrite documents return those
  columns unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate results that are read more than once are written under ``spark.checkpoint.dir``, so losing an executor
  only reruns its in-flight tasks.
"""
