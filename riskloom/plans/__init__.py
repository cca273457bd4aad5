"""The lender's batch jobs, composed from the operators.

A job takes the session and the folder of source tables (see ``riskloom.sources.catalog``) and returns a
DataFrame. A job that also delivers tables takes an ``output_dir`` (see ``riskloom.sources.outputs``). Its
``build_*`` function, where there is one, does the same work from DataFrames and writes nothing.

Delivered feature tables have a column for every category in the data. The jobs return their headline
columns, which are the same whatever the data holds.

The ``.sql`` file named after a job states its result independently, for DuckDB; the tests compare the two.
"""
