"""DataFrame transformations.

The operators share three schemas, each optionally including the grouping columns in ``by``:

* **points**: ``id bigint, features array<double>``; ids are unique within a group.
* **lists**: ``id, neighbor_ids array<bigint>, distances array<double>``, nearest first.
* **edges**: ``id, neighbor_id bigint, dist double, neighbor_rank int``.
"""
