"""Text corpus preprocessing for language model training.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Null or duplicate ``doc_id`` values are preserved, and each input row gets its own result.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. Scoring operators ignore them; filters return them unchanged.
"""
