"""Structured Streaming jobs over the till feed: ingestion, monitoring and live totals.

Every job reads a landing folder of Parquet files with the declared feed schema, keeps
its progress (and any state) in a checkpoint folder, and writes through sinks that are
safe to replay: the file sink's own commit log, or ``foreachBatch`` writers that put each
micro-batch in a folder named by its batch id, overwritten if the batch runs again.
"""
