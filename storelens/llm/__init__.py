"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, vectors or
conversations, and the job that applies it to a folder of tables. Operators read
only the columns they name, so other columns of the input may have any name.
"""
