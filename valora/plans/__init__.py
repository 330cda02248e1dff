"""Named jobs over a folder of input tables.

Every public job here takes ``(spark, folder)`` - a session and a folder
holding ``<table>.parquet`` files - plus keyword settings, and returns a lazy
DataFrame.  Next to each job, a ``*_SQL`` constant states the same result in
plain SQL over views named after the tables; the tests run it in DuckDB and
compare.
"""
