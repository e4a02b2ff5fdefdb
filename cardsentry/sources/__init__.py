"""Readers and writers: delivered transactions, CSV uploads, ingest, the
predictions table and the shared output folder."""
