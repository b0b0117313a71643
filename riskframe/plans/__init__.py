"""Jobs composed from the operators. Each public job takes ``(spark, source_dir)``, reads the tables
it needs from ``source_dir`` and returns its result as a DataFrame."""
