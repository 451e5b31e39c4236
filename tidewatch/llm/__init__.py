"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder.  Rows with nulls, empty or very long texts,
repeated rows and empty tables all have a result that the operator's
docstring states.
"""
