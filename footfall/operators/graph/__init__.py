"""Undirected graphs, stored as distinct ``(src, dst)`` edges of string node ids with ``src < dst``.

Most algorithms run per connected component. Components that pass a size check are sent to tasks as
arrays (:mod:`.tasks`); larger ones are processed with distributed joins, with the same result.
"""
