"""Live jobs on Structured Streaming: the collector, the daily-active stream and
the ledger-backed daily-active stream.

Every sink is a ``foreachBatch`` that writes one folder per micro-batch id with
overwrite, so a batch replayed after a failure replaces its own earlier attempt
and the checkpoint plus the folders give exactly-once output.
"""
