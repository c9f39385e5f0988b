"""Operators that prepare a text corpus for training language models.

They take a table of documents with an integer `doc_id` and a `text` column. Spark partitions, shuffles and aggregates
the rows; each task processes text as NumPy arrays in batches of a few megabytes. The rest of the library does not
depend on this package.
"""
