"""Preparation of text corpora for language-model training: filters, de-duplication and packing.

Each module holds one operator, which takes and returns DataFrames, and a query
function taking ``(spark, folder)`` that runs it over that folder's tables.
"""
