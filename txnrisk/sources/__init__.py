"""Readers and writers: the transaction tables, score logs and stored artifacts."""
