"""Operators for preparing language-model training text.

Each module holds one operator. They take and return DataFrames; the jobs at the end of each module
read the tables of a folder and have the form ``job(spark, root) -> DataFrame``.
"""
