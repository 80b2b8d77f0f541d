"""Text corpus preparation for language model training: deduplication, filtering, decontamination and mixing.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

* Documents are rows with an integer ``doc_id`` and a ``text``. Other columns never affect the result, regardless of
  their names.
* Null text is treated as empty. Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows with the same ``doc_id`` are assumed to be duplicates; each operator documents how it handles them.
* Empty input produces an empty result with the usual schema.
"""
