"""Analytics over the typed table.

A *creature* is the aggregate of all rows with the same non-null id, since the table may contain
duplicates and multiple versions of an id. Duplicate rows and array elements do not affect results.
"""
