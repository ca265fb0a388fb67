"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so the results can be composed and passed to ``selectExpr``, ``where``
and ``aliased_exprs``. A whole expression then reaches the JVM in one call instead of one call per operator, which
matters for streaming jobs that rebuild their plans for every batch.
"""
