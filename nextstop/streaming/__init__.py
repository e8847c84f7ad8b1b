"""Structured Streaming jobs that incrementally update tables as action records arrive.

Records can arrive days late and must still be processed, which rules out watermarks. Without a
watermark, Spark's state store would grow unbounded on the executors, so each job keeps its state
in tables partitioned by day. Each micro-batch is aggregated and then merged into only the
affected partitions.
"""
