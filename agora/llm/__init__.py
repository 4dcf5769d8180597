"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
:mod:`agora.llm.jobs` applies them to the tables of a data folder.
"""
