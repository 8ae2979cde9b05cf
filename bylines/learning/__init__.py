"""Models that fill gaps in a collection or describe its writers.

A model that grows with the vocabulary or the number of writers is a table and is applied by a join. MLlib
is used where the model has a fixed, small size.
"""
