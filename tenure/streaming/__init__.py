"""Structured Streaming versions of the incremental jobs.

Sources are file streams over the raw table folders (new files are new
batches). Progress lives in the query checkpoint; keyed results go to a
merge-on-read Parquet table written once per micro-batch epoch, so a batch
replayed after a restart overwrites its own output instead of adding to it.
"""
