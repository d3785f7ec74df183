"""Preparation of text and vector corpora for training language models.

Each module holds one operation as functions on DataFrames and columns;
:mod:`whalewatch.llm.queries` applies them to a folder of tables.
"""
