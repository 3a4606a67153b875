"""Composite jobs built from the operators. Functions taking
(spark, data_dir) read the named parquet tables in data_dir."""
