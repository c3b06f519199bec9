"""Text corpus preprocessing for language model training.

Operators take documents with an integer ``doc_id`` and a string ``text``. Other columns are never
read; any that an operator passes through keep their names and values, regardless of column name.
Nothing outside this package depends on it.
"""
