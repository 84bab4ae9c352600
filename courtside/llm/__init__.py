"""Preparing text corpora for language-model training: cleaning, deduplication,
tokenization, scoring and packing of a ``documents`` table (``doc_id``, ``text``)."""
