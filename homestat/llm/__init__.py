"""Preparing text, pages, vectors and conversations for language-model training.

Every module holds one operation on DataFrames with its own parameters; `queries` applies
them to a folder of tables with production settings.
"""
