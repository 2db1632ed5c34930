"""Batch jobs that build and publish a star schema from source files and tables."""
