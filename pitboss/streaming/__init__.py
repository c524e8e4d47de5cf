"""Structured Streaming building blocks.

* ``detector``: the detector over arriving log files; every micro-batch is a batch step on
  saved state, and the log that is ahead waits for the other.
* ``run``: streams that append to tables, with RocksDB state.
* ``feed``: the electronic-table feed parsed continuously, earliest message per id.
* ``ingest``: arriving bet-log files into the clean wager table, exactly once.
* ``activity``: hourly table activity in event time with a one-hour lateness.
"""
