"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame or files out); ``jobs`` applies them to a folder of tables.
Documents are rows with an id column and a text column. Unless a module says
otherwise, a null text counts as an empty one, repeated rows are treated like
any other row, an empty table gives an empty result, and columns the operator
does not need are ignored, whatever their names.
"""
