"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on DataFrames of documents or pages; ``queries``
applies them to the tables of a folder.
"""
