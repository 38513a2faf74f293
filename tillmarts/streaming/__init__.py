"""Streaming jobs that update tables incrementally as till feed files arrive.

Late lines must never be dropped, so no watermark could ever evict rows from a state store. The target table
is therefore the only state: each micro-batch is aggregated independently and merged idempotently into the
affected partitions, so replaying a batch is safe. Every job catches up with the feed and returns its table.
When called again with the same destination, it resumes from its checkpoint.
"""
