"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame.  Where
an input column has the name of a column that the operator adds, the added one
replaces it; all other input columns are left alone.
"""
