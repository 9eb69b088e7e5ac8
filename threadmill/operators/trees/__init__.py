"""Binary classification trees, stored as DataFrames with one row per node.

A node's ID is its path from the root: `T`, `TL`, `TLR` and so on. One DataFrame can hold several
trees, identified by the `tree` column.
"""
