"""Prepare text corpora for language-model training.

Nothing else in the library imports this package. Operators take and return DataFrames. Row-wise
operators append their columns to the input, replacing input columns of the same name and passing
the rest through; other operators read only the columns they specify. IDs are integers.
Each text is processed whole regardless of length, so task memory scales with the longest text.
"""
