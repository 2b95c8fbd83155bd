"""Operators over DataFrames: validation, linking, merging, hierarchy, audit."""
