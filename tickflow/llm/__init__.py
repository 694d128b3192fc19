"""Text corpus preparation for language-model training.

The operators take documents as a DataFrame with the columns ``doc_id`` and ``text``. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Every input row gets its own result, including duplicate rows and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator. An operator that adds columns overwrites existing columns
  of the same name and passes the rest through.
"""
