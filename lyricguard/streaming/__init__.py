"""Structured Streaming jobs: landing folders in, checkpointed idempotent tables out.

Every job reads a landing folder with a declared schema, keeps its progress
(source offsets and any operator state) in a checkpoint folder, and writes
each micro-batch so that replaying it after a failure replaces its own
output instead of adding to it.
"""
