"""Preparation of language-model training data: filtering, deduplication,
extraction, formatting, mixing and packing of document tables.

The operators take and return DataFrames, read whole texts and leave no rows
out unless that is what they are for.  The rest of the library does not
depend on this subpackage.
"""
