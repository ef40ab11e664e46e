"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to whole tables of a data folder.
"""
