"""Readers and writers: Parquet tables by name, the override sheet's CSV export, and the
full-refresh and per-run sinks the jobs write to."""
