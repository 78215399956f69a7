"""DataFrame-to-DataFrame transformations.

Operators are independent of table locations. Most are lazy; those that iterate or reuse an
intermediate result checkpoint it to the shared directory.
"""
