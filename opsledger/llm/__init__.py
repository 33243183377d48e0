"""Corpus preparation for language-model training: filtering, de-duplication, mixing and encoding.

Each module holds one operator with a general DataFrame interface and a job
that applies it to a whole table of a folder of Parquet tables.
"""
