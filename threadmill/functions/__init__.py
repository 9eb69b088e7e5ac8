"""Row-level expressions composed from Spark's built-in functions.

The helpers take and return Spark SQL strings, so the same expression works in `selectExpr`, view
definitions and lambda bodies, and a wide projection needs only one JVM call.
"""
