"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs(a: str | Column, b: str | Column) -> Column:
    """True when two values are not equal, counting a NULL on either side, or both, as differing.

    This is how a missing value behaves in the audits: it never equals anything,
    not even another missing value.  Neither ``!=`` (NULL) nor ``eqNullSafe``
    (NULL equals NULL) gives that.
    """
    return F.coalesce(col(a) != col(b), F.lit(True))


def list_position(c: str | Column, labels: Sequence[str]) -> Column:
    """Zero-based position of the value in ``labels`` (exact match), NULL when absent or NULL."""
    # Comparing with one label after the other takes a fraction of the time that array_position does.
    pos = F
    for i, label in enumerate(labels):
        pos = pos.when(col(c) == F.lit(label), F.lit(i).cast("bigint"))
    return pos


def strict_position(c: str | Column, labels: Sequence[str], name: str) -> Column:
    """Like :func:`list_position`, but the query fails on a value outside the list.

    The error names the column and the offending label.  Spark evaluates the
    check only when the column is computed, so the result must be written or
    collected (not merely counted) for the check to run.
    """
    pos = list_position(c, labels)
    shown = F.coalesce(F.concat(F.lit("'"), col(c), F.lit("'")), F.lit("NULL"))
    message = F.concat(F.lit(f"column {name}: label not in its list: "), shown)
    return F.when(pos.isNull(), F.raise_error(message)).otherwise(pos)


def normal_form(c: str | Column) -> Column:
    """Surrounding white space removed, then lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
