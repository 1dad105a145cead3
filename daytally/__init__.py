"""Spark jobs that count, sum, sample and validate data delivered in plain date folders."""

from daytally.bucket import Bucket

__all__ = ["Bucket"]
