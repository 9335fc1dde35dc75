"""Structured Streaming jobs.

Every job reads its table as a file stream and writes through
``foreachBatch`` into a :class:`~lifespark.sinks.store.RunStore` keyed by
the micro-batch id: a batch's outputs go to a fresh attempt directory and
become visible only when the batch commits. Spark replays a batch that did
not finish with the same id and the same input, and the replay's commit
supersedes the unfinished attempt, so outputs are exactly-once without
deleting anything. Progress lives in the query's checkpoint folder, so a
stopped job restarts where it left off.
"""
