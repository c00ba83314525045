"""DataFrame operators over a version of the marketplace tables.

Every operator takes a mapping of table name to DataFrame (see
``gigloom.sources.tables.Tables``) and parameters, and returns a DataFrame.
"""
