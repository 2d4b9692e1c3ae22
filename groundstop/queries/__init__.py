"""All jobs and reports with their default settings, exposed as functions of ``(spark, folder)``.

``folder`` contains the input tables (see ``folder.Tables``). A query that runs a job writes its output to a
temporary path that exists for the lifetime of the Spark application; call the job directly to persist its output.

Where a query can be expressed in SQL, the corresponding ``_sql`` module provides a DuckDB reference
implementation, and the tests compare the two results.
"""
