"""velocast: a PySpark engine for feeds of nested JSON records.

It decodes a message topic of registry detail responses into tables, reports
grouped counts and current-state analytics over them, keeps a versioned table
with history, time travel, updates, change feed and diffs, and replays or runs
the feeder that fills the topic. Everything is a DataFrame operation.
"""

__version__ = "0.1.0"
