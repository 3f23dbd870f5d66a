"""Readers and writers: the payment topic, the risk tables and the archive."""
