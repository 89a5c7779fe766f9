"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and one job function of
``(spark, data_dir)`` that applies it to the whole corpus table and returns a digest of the
result. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
