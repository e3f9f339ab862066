"""Preparation of large text corpora for language-model training: quality rules, removal
of repeated text, mixing, sharding, packing, scoring and fingerprints.

Every operator takes a table of documents (``doc_id``, ``text`` and any further columns)
and works on whole texts over the whole table.
"""
