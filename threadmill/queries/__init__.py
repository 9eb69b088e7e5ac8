"""Ready-made reports. Each takes a session and a folder of Parquet exports.

Those that need stored tables build them in a scratch database. With a persistent catalog, run
and read them inside a `scratch_scope`, which drops that database again. Those whose tables or
files are worth keeping also take a `Database`, and leave them there.

The `*_sql` modules state the same results in DuckDB's SQL, as an independent check.
"""
