"""Text corpus preprocessing for language model training.

The operators take documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row. Duplicate rows produce identical results, and a null or
  duplicate ``doc_id`` is passed through like any other.
- Extra columns are ignored, regardless of their names. Filters return them unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
