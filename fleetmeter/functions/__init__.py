"""Scalar functions that take and return Spark SQL expression strings, for ``selectExpr``, ``where`` or ``expr``.

A usage table has dozens of fields. Sending each expression to the JVM as a single string keeps plan construction
down to milliseconds, which matters for streams that rebuild their plan for every micro-batch.
"""
