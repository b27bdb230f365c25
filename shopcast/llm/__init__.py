"""Preparing text corpora for language-model training.

Each module holds one operator, which takes DataFrames and keeps only the id
and text columns it is told to use, so further columns of the input never
clash with its own. A function of ``(spark, folder)`` at the end of the module
applies it to the tables of a folder. Texts are processed whole; a missing text
counts as empty unless a module says otherwise.
"""
