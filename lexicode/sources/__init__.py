"""Readers of the source tables and vocabularies, and writers of coded snapshots and queues."""
