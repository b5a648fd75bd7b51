"""Operators that prepare text for language-model training: filtering, deduplication, scanning, encoding, scoring.

Every operator takes DataFrames and reads only the columns it names, so extra columns never clash. Unless a
docstring says otherwise, a null text counts as an empty one, a row is one document even where rows repeat, and
an empty table gives an empty result.
"""
