"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general interface over DataFrames and a
``<name>_report`` job of ``(spark, folder)`` that applies it to the corpus
tables in ``folder``.  ``corpus_pipeline.py`` chains five of them.
"""
