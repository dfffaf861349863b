"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors.  Spark
reads, partitions and shuffles the rows; the work inside a task runs on Arrow columns
with numpy.  Nothing else in the library depends on this package.
"""
