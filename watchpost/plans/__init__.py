"""Idempotent end-to-end jobs that compose operators and read and write data directories."""
