"""feedlens: product analytics and experimentation on feed and messenger event logs, on Spark.

The library is a set of DataFrame -> DataFrame operators (``feedlens.operators``), the readers
that type the raw logs (``feedlens.sources``), column helpers and statistics
(``feedlens.functions``), runnable jobs that read a data folder and store their outputs
(``feedlens.plans``) and Structured Streaming versions of the continuous jobs
(``feedlens.streaming``).
"""

__version__ = "0.1.0"
