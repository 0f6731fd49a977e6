"""Corpus operators for preparing language-model training data.

Each module is one operator over DataFrames; nothing else in the package
imports this subpackage.
"""
