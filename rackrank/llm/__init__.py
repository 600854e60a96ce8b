"""Text corpus preprocessing for language model training.

Document DataFrames have an integer `doc_id` column and a `text` column. Unless an operator states otherwise:

- Null text is treated as empty, text is never truncated, and empty input yields empty output.
- "Earlier" means a smaller `doc_id`. Null IDs sort last, and ties are broken by a hash of the text.
- Rows with the same ID and text are treated as one document and all receive the same result.
- Other columns pass through, but are overwritten if their name collides with an output column.
"""
