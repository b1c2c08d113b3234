"""Operators that turn raw text tables into training data.

Each module holds one operator with its own parameters; ``queries`` applies
them with production parameters to whole stored tables.
"""
