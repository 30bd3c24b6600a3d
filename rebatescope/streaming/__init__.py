"""Incremental jobs over arriving claim files (Structured Streaming with ``foreachBatch``)."""
