"""Structured Streaming jobs over a directory of arriving log files or post files.

Every job checkpoints its state and offsets, writes through ``foreachBatch``
idempotently (a re-run batch overwrites what it wrote before) and can be
stopped and restarted from its checkpoint without loss or double counting.
"""
