"""Ready-made runs of every job over one folder of Parquet tables.

Each query takes a session and that folder and returns a DataFrame. Whatever a job writes goes to a
new scratch folder, and its result is read back from there. :mod:`shardalign.queries.tables`
describes the tables. Where SQL can state a result, a ``*_SQL`` constant beside the query does so
in DuckDB's dialect, and the tests compare the two.
"""
