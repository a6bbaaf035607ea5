"""Operators that prepare text, pages and vectors as training data for language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
a folder of tables. Nothing else in the library imports this subpackage.
"""
