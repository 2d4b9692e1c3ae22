"""Operators that build a language model training corpus from web pages and raw documents.

Each operator takes and returns DataFrames. All operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Duplicate rows are processed like any other, so a result with one row per document preserves them.
- IDs may be null or duplicated. Such rows are distinguished by their content.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect it, regardless of their names.

Nothing else in the library depends on this package.
"""
