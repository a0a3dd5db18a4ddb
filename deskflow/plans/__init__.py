"""Runnable queries: each function takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` per table), runs an operator composition with the job
configuration and returns a DataFrame. Jobs that write (the growth report, the override
sync, the streaming tables) keep their tables under the session's shared work folder."""
