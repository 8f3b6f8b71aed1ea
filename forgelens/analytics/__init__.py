"""Analytics jobs over a software community's commits and reviews.

Each analysis is a job that reads from a source. Those based on the commit, review or event table
are also exposed as DataFrame transformations, so a stored table can be reused without a rebuild.
"""
