"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory, either an export or a live store, is never modified. Queries that run a job require
an export and write to a store in the shared scratch directory, which extends the export's tables
without copying them. Queries expressible in plain SQL have a reference implementation in
`sql/<name>.sql`, which the tests compare them against.
"""
