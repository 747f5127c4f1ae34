"""starloom: Spark DataFrame operators for turning a raw shop extract into a star schema.

The library has five parts:

* ``starloom.sources``   - reading the extract (Parquet or CSV) with an exact source-row ordinal.
* ``starloom.operators`` - generic table operators: cleaning, keys, joins, profiles.
* ``starloom.functions`` - column functions for dates, times and calendars.
* ``starloom.plans``     - the warehouse build, integrity checks, loaders and reports.
* ``starloom.streaming`` - Structured Streaming ingestion jobs.

Every operator is a pure function from DataFrames to a DataFrame; nothing runs at import.
"""

__version__ = "0.1.0"
