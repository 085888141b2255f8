"""Preparing text collections for training language models, as Spark jobs.

Each module holds one operator over a table of documents or vectors;
``queries`` applies them to the tables of a folder.
"""
