"""Preparing text corpora for language-model training.

Filters, de-duplication, decontamination, mixing and tokenised output over tables of
documents, pages and embeddings.  Operators take and return DataFrames; each module's
``*_report`` or job function of ``(spark, tables_dir)`` applies its operator to a stored table.
"""
