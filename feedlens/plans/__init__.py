"""Runnable jobs: each reads a data folder of Parquet tables and returns (and, where the job
stores output, also writes) a DataFrame. Every job has the signature ``job(spark, data_dir)``."""
