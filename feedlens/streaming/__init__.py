"""Structured Streaming versions of the continuous jobs.

Every job reads the logs as file streams in arrival order and writes through ``foreachBatch``
into Parquet tables partitioned by event date. Each micro-batch is idempotent: new rows are
appended only if the stored partitions of their dates do not already hold them (an anti-join on
every column), and derived tables are recomputed for the dates a batch touched and replace those
partitions. A batch replayed after a failure or restart therefore changes nothing, and late rows
or copies that arrive in different micro-batches are handled without unbounded streaming state.
"""
