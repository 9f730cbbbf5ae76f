"""Text corpus preparation for language model training: cleaning, deduplication, scoring, packing and archiving.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row. Rows with the same id and text get the same result.
- A null id is treated as a regular id and sorts first.
- Other columns pass through, but are overwritten if they share a name with an output column.
- An empty input produces an empty output with the same schema.

Nothing else in the library imports this package.
"""
