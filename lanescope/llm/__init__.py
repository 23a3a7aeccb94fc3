"""Operators that preprocess a text corpus for language model training. Nothing else in the library imports them.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise:

- Each row is one document and produces one output row, even if its ID is null or duplicated or the row is a duplicate.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Empty input produces an empty result with the same output schema.
- Other columns are neither read nor returned, so their names and null values have no effect.
- Documents are processed whole. A task holds a few megabytes of text at a time, or one document if that is larger.
"""
