"""Column expressions and column naming helpers. Nothing here triggers a Spark job."""
