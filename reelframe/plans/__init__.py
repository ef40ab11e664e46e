"""Catalogue analyses: each is a lazy function returning a DataFrame.

Every analysis accepts either a ``Catalog`` or a ``(SparkSession, folder)``
pair, plus keyword parameters whose defaults are the standard questions.
"""
