"""Spark SQL expression builders.

Builders take and return SQL strings. A feature plan has thousands of expression nodes, and SQL
strings need one JVM call per column, whereas ``Column`` objects need one per node.
"""
