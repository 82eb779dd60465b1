"""Spark SQL expressions for scores, measures, exact arithmetic and date/time handling.

Expressions are SQL strings, so one definition works in ``selectExpr``, ``where``, ``F.expr`` and
ad hoc SQL, and a long expression takes a single JVM call instead of one call per operator.
"""
