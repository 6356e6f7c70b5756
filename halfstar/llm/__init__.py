"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame of documents with a 64-bit ``doc_id`` column
and a ``text`` column. They read only their documented columns, so other columns may have any name.
Null text is treated as empty, and empty input produces an empty result with the usual schema. Each
operator's docstring describes how it handles ties, duplicate rows and null ids.

Nothing else in the library depends on this package.
"""
