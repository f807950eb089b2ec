"""Tables maintained incrementally from raw data with Structured Streaming.

Source rows can arrive months late and must not be dropped, so no watermarks are used. Aggregation and deduplication
state is kept in Spark's state store. Spark's other stateful operators send all rows for a key to one task and cannot
retract emitted rows, so the remaining state is stored in Parquet, bucketed by key. Each micro-batch reads only the
affected buckets and is merged using the same skew-safe operators as the batch jobs. In both cases, writes are versioned
by batch ID, so replaying a batch after a restart is idempotent.
"""
