"""Spark SQL expression builders.

Every function takes and returns SQL strings for use with ``selectExpr`` or ``pyspark.sql.functions.expr``.
Feature tables have hundreds of columns. A SQL string needs one JVM call per column, whereas ``Column``
operators need several calls per node, so wide plans are built about twenty times faster this way.

Escape column names with ``sql.quote`` and data values with ``sql.literal`` before embedding them.
"""
