"""Batch jobs that read from input paths, compose operators and models, and publish the results."""
