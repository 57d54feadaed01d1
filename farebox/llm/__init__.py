"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents and the job of
``(spark, folder)`` that applies it to a stored corpus.
"""
