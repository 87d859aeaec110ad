"""Operators for preparing language-model training data: filtering, cleaning, deduplication and encoding.

Nothing else in the package imports this subpackage. Each module holds one operator with
its general interface and, below it, the job that applies it to a whole table.
"""
