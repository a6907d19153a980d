"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as an empty string. Input text is never truncated, regardless of length.
- Rows with the same ``doc_id`` and ``text`` get the same result. Null ``doc_id`` values sort last.
- Other columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
