"""Text corpus preparation for language model training: cleaning, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Each row is a separate document, even if its ``doc_id`` is null or the row is an exact duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When they are passed through, an output column overwrites an
  input column of the same name.

Nothing else in the library imports this package.
"""
