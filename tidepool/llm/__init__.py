"""Preparation of training text: filters, de-duplication, packing, archives.

Every module holds one operation on a table of texts.  An operation takes
DataFrames and parameters; :mod:`tidepool.llm.queries` applies each of them
to the landed tables and derives compact digest columns from its output.
"""
