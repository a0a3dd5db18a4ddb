"""Incremental versions of the jobs on Structured Streaming. Each micro-batch is written
through ``foreachBatch`` into tables keyed by batch id or by key, so a batch replayed after a
failure replaces its own output instead of adding to it; the stream's checkpoint records
which input has been consumed."""
