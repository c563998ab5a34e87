"""Structured Streaming jobs over the weather and forecast topics.

Every stateful step groups on the watermarked observation-time column (or a window on
it), so its state is dropped once the watermark passes, and picks "first arrival"
versions with ``min_by`` over (broker time, partition, offset). The result therefore
does not depend on how records are split across triggers. Outputs go through
``foreachBatch`` into keyed tables and file-backed (or Kafka) topics; both are
idempotent per key, so a replayed trigger after a restart changes nothing.
"""
