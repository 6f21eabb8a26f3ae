"""Business rules implemented as DataFrame transformations.

Most operators add columns to their input, so they can be chained without joins.
"""
