"""Structured Streaming jobs that update tables incrementally.

Corrections arrive over a year late and must still be applied, so no job uses a watermark.
Deduplication and matching use Spark's keyed state, backed by RocksDB. Features need each wallet's
full history, which is stored in a table. Each table records its last batch ID, making replays
idempotent. A job stores its checkpoint with its tables and refuses to write to tables populated by
another job.
"""
