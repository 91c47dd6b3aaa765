"""Text statistics and indexes.

Inputs have a ``line`` column. Some operators also require ``book_id`` and ``line_no``.
"""
