"""Tables, reports and jobs composed from the operators.

Each module holds ``DataFrame -> DataFrame`` builders and, for the jobs a user
runs, a function of ``(spark, source_dir)`` that reads the landed tables from
``source_dir`` and returns the result DataFrame.
"""
