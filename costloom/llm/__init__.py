"""Corpus preparation for language-model training: extraction, filtering, deduplication and token output.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They all
handle edge cases the same way:

- null text is treated as empty, and text is always processed in full, regardless of length;
- empty input produces an empty result;
- extra columns do not affect an operator. Any columns it adds overwrite input columns with the
  same names.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
