"""Readers: the playlist dump (table or raw slice documents) and exchanged files."""
