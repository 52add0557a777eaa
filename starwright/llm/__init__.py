"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface and a thin
``run_*`` job that applies it to a folder of tables. Nothing else in the
library depends on this package.
"""
