"""Multi-hop graph traversal using iterative joins.

Each iteration is materialized to a scratch table, which truncates lineage and survives executor
loss. The number of iterations is logarithmic in the length of the longest chain, and each one
processes only the unresolved part of the graph.
"""
