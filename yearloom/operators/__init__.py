"""Domain-agnostic table operators that take and return DataFrames.

Any key may be heavily skewed, so no operator processes a whole group in a single task unless its
docstring states what bounds the group's size.
"""
