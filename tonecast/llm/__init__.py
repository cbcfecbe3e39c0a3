"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (``doc_id``, ``text``)
and a job ``(spark, tables_folder)`` that applies it to the whole ``documents``
table. Operators read only the columns they name, so further columns of any
name do no harm.
"""
