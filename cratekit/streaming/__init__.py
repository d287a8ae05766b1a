"""Structured Streaming versions of the order and invoice jobs.

Every job reads a table folder as a file stream, so new drop files are
picked up as they land, and records its progress in a checkpoint folder:
a restart resumes after the last committed micro-batch. Each micro-batch is
written under its own epoch folder, once: a replayed batch finds its
committed folder and writes nothing, so a batch counts exactly once.
Readers merge the epochs, so late or repeated input never moves a result
backwards, and snapshots written by the ``compact_*`` functions keep reads
short on long-running streams.
"""
