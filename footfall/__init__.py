"""Spark jobs for mining user-business interactions on a business review site."""

__version__ = "0.1.0"
