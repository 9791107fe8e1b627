"""Preparing text for language-model training: cleaning, de-duplication, tokens.

Every module takes DataFrames and returns DataFrames; `queries` applies them
to the tables of one folder. Nothing else in the library imports this package.
"""
