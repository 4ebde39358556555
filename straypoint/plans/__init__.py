"""Execution strategies that keep task size, broadcast size and lineage bounded as data grows."""
