"""Structured Streaming jobs that incrementally update Parquet tables.

No job sets a watermark: records can arrive days or weeks late and must not be dropped. State is
stored in RocksDB, so it is bounded by executor disk space rather than heap size.
"""
