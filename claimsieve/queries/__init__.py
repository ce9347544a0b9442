"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Unless a query takes dates, each calendar month is audited as a separate run. Queries that write a table
take a `warehouse` directory, which defaults to a temporary directory for the application.
Audit queries also read the sheet tables, master data, overrides and billing lines in that warehouse.

Most queries have a companion `.sql` file with an independent reference implementation in plain SQL.
See `claimsieve.queries.definitions`.
"""
