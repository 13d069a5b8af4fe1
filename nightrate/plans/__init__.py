"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

"Prepared rows" are the listings that pass cleaning, with the model columns (price and the 15 features) parsed.
"Model rows" are prepared rows with no infinite values. They are split into training and test sets by listing.

Output tables are written under `output_dir`, which defaults to a new directory in `spark.checkpoint.dir`.
The `*_sql` modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""
