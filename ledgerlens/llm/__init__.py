"""Operators that prepare text for language-model training: quality, deduplication, decontamination, privacy,
URL filtering, language identification and tokenisation.

Each module offers an operator on DataFrames and a job ``(spark, data_dir) -> DataFrame`` that applies it to a whole
table. A document is a row with ``doc_id`` and ``text``; other columns pass through or are ignored, as each operator
states. Nothing outside this subpackage imports it.
"""
