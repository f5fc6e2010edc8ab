"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of texts.  Operators read only
the columns they name, so extra columns never clash with their own, and a NULL
text counts as an empty one unless a docstring says otherwise.  ``queries``
applies each operator to a folder of tables.
"""
