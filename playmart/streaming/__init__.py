"""Structured Streaming jobs: incremental ingest, hourly counts, sessions, fact rows.

Every job reads files as they land, processes each micro-batch with
``foreachBatch`` and writes the batch's output to a folder named for the
batch id, overwriting it.  Together with the query's checkpoint this makes
each job exactly-once across stops and restarts: a batch that is replayed
after a failure rewrites the same folder with the same rows.
"""
