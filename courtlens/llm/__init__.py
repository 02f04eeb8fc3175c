"""Operators for preparing language-model training data.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them to the tables of a folder.
"""
