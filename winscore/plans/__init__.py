"""End-to-end jobs over a data folder; each job is ``job(spark, data_dir) -> DataFrame``."""
