"""Operators that prepare large text collections for training language models.

Each module holds one operator; 'queries' applies them to the stored tables.
"""
