"""Idempotent batch jobs that load, repair and validate a store."""
