"""Table I/O: schemas, Parquet and CSV sources, stored tables and scratch space."""
