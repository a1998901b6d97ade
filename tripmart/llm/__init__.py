"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`tripmart.llm.jobs`
applies them to whole tables as ``(spark, root) -> DataFrame`` functions.
"""
