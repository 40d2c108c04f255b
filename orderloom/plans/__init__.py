"""Jobs that build and maintain the bronze, silver and gold tables.

``warehouse`` defines and updates all tables. The other modules contain the queries: each takes
``(spark, data_dir)``, runs one job on the tables in ``data_dir`` using a new scratch directory
and returns the result as a DataFrame.
"""
