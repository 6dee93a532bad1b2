"""Idempotent warehouse jobs. Each reads, transforms and writes data, and logs the run."""
