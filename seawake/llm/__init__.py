"""Training-data operators: filtering, near duplicates, privacy, tokens and packing.

Nothing else in the library imports this subpackage. Operators take DataFrames and column
names; :mod:`seawake.llm.jobs` applies each to whole tables of a folder.
"""
