"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes rows with an integer ``doc_id`` and a ``text``, and follows these rules:

- It returns one row per input row, so duplicates are preserved and empty input produces empty output.
- ``doc_id`` may be null or non-unique. Rows with the same id but different texts are separate documents. Where
  order matters, null ids sort last.
- Null text is treated as an empty string. Input text is never truncated.
- An operator that adds columns overwrites existing columns of the same name and preserves all others.

The rest of the library does not depend on this package. See ``README.md`` in this directory for a usage guide.
"""
