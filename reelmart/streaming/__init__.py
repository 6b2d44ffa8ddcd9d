"""Structured Streaming jobs that incrementally update tables from the feeds.

Late messages must never be dropped, so there is no watermark and state never expires. State is
therefore kept in the published Parquet tables, which are read selectively, rather than in Spark's
state store. Each micro-batch commits its results together with the processed message ids. This makes
processing idempotent: a duplicate message, whether from the feed or a replayed batch, has no effect.
"""
