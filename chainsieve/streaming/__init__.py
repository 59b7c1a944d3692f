"""Structured Streaming jobs that process files from a landing directory.

Each job stores its checkpoint and results under ``output_dir`` and returns the running query. Arbitrarily late rows
are accepted, so no watermark could ever evict streaming state. The jobs therefore keep no state in Spark and instead
deduplicate against the rows stored in the same daily partitions.
"""
