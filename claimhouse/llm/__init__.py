"""Text preprocessing for language-model training: filter, deduplicate, redact, tokenize and pack.

The operators take a table of documents with the columns ``doc_id`` and ``text``. Nothing else in
the library depends on this package.
"""
