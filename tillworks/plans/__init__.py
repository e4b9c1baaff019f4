"""Spark jobs, organized by domain.

A job is a function that takes a Spark session and `data`, the input tables (see
`sources.tables.open_tables`), and returns a DataFrame. All other parameters have defaults. Jobs that
write output publish a new version to `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.

A `.sql` file named after a job contains the equivalent SQL query, and the tests compare their results.
"""
