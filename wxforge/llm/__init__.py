"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, mixing, formatting and binary output, each a Spark job over a table of
documents (``doc_id``, ``text``, ``source`` and any further columns)."""
