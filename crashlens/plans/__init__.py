"""The crash analyses: each module holds functions of DataFrames, a ``*_job``
wrapper of ``(spark, root)`` that reads the tables under ``root``, and, where the
result can be stated in plain SQL, a ``*_SQL`` constant used by the tests."""
