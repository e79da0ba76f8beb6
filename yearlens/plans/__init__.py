"""The named jobs. Each is a function ``(spark, data_dir) -> DataFrame``."""
