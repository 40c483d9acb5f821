"""Structured Streaming jobs that incrementally update plain tables as files arrive.

Responses can arrive hours or days late and be redelivered at any time, and none may be dropped or
counted twice. No watermark can guarantee that, and state without expiry would grow unbounded. These
streams therefore keep no state in Spark: each micro-batch is deduplicated against the keys in the
stream's own tables. Each batch's writes take effect exactly once.
"""
