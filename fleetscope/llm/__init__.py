"""Corpus preparation for language-model training: deduplication, filters, decontamination and mixing.

Every operator takes DataFrames and parameters; the function beside it that takes
``(spark, root)`` applies it to a whole table of ``root`` with production parameters.
"""
