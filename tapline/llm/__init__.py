"""Operators that prepare a text corpus for language-model training.

Each module holds one operator, working on any DataFrame with an id and a
text column, and the query that applies it to a folder of tables.
"""
