"""Incremental jobs for playlist files that arrive on a stream."""
