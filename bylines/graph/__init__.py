"""Algorithms on a collection's co-authorship and citation graphs.

Iterative jobs checkpoint their state to a workspace after every iteration. This truncates lineage, and
losing an executor costs at most one iteration.
"""
