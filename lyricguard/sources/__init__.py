"""Readers, sinks and the job workspace."""
