"""Batch jobs that read from and write to paths. Each is also exposed as a CLI command."""
