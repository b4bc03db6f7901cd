"""Preparing text corpora for language-model training: filtering, deduplication, mixing and encoding.

Every operator takes and returns DataFrames.  Import the module of the operator
you need; :mod:`spectraframe.llm.jobs` applies them to a folder of tables.
"""
