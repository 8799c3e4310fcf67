"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; each works on any table with an id and a text (or
vector, or page) column whose names are arguments.  ``queries`` applies the
operators to the corpus tables ``documents``, ``pages`` and ``embeddings``.
"""
