"""Algorithms that process many graphs at once.

An edge table has the columns ``node`` and ``neighbour``, plus key columns that identify the graph
an edge belongs to, such as a venue or an hour. An undirected edge is stored in both directions.
"""
