"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, every operator follows these conventions:

- Null text is treated as the empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are processed in full, without truncation.
- Extra columns pass through unchanged, except that an output column overwrites one of the same name.
- Every input row produces an output row. Rows with the same id and text count as one document and
  get the same result; rows that share only the id are different documents.
- "Earlier" means a smaller ``doc_id``. Null ids sort last.
- An empty corpus produces an empty result with the usual output schema.
"""
