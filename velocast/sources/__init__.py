"""Sources and sinks: stored tables, topic records, JSON folders and fetch logs."""

from velocast.sources.tables import not_stored, read_table, write_batch_partition
from velocast.sources.topic import topic_batch, topic_stream
from velocast.sources.jsonfolder import json_scan, json_stream
