"""Named jobs over the feed tables, each a function of (spark, base_dir).

`base_dir` is the folder holding the input tables as `<name>.parquet`. Jobs
that write place their output under the session's checkpoint folder.
"""
