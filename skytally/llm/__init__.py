"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and sharding.

Nothing else in the library imports this package. Unless an operator documents otherwise:

* documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is never truncated;
* words are delimited by ASCII whitespace;
* every input row is processed, including duplicates and rows with a null ``doc_id``;
* empty input produces an empty result with the usual schema;
* other columns pass through unchanged, regardless of name, unless an output column overwrites them.
"""
