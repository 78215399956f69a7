"""Batch jobs that take storage locations, apply operators and write the results."""
