"""Tables maintained incrementally with Structured Streaming.

Rows can arrive months late and must not be dropped, so no job sets a watermark. State therefore grows with
the number of distinct keys and is stored on disk in RocksDB.
"""
