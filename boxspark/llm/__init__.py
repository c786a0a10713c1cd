"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

* Null text is treated as an empty string, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored or passed through unchanged, regardless of their names.
* Per-document operators return a result for every row, including those with null or duplicate ids.
  Cross-document operators first make ids unique; see ``corpus.ensure_unique_doc_ids``.
* Ties between documents are broken by the smallest id.
"""
