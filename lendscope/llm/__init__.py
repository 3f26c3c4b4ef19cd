"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole texts. ``jobs``
binds the operators to a folder of tables; nothing outside this subpackage
imports it.
"""
