"""Generic table operators composed from DataFrame calls.

``dedupe`` keeps one whole row per key, ``key_violations`` and ``orphans``
check primary and foreign keys, ``connected_components`` labels a graph given
as an edge table, and ``lower_median`` finds an exact per-group median without
gathering a group in one task.
"""
from starling.operators.dedupe import dedupe, pick_one

__all__ = ["dedupe", "pick_one"]
