"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and,
at its end, the job that applies it to the stored tables of a data folder.
"""
