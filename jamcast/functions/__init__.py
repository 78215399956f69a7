"""Column expressions based on Spark's built-in functions, plus date and time helpers.

The larger expressions are cached because streaming jobs rebuild their plans for every micro-batch.
"""
