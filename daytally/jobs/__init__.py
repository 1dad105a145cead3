"""Batch jobs that read files from a bucket, write a result and log a summary."""
