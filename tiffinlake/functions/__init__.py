"""Column expressions that parse exported strings into typed values.

All of them are built-in Spark expressions. None raises on malformed input, and none depends on the
session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def isolate_codegen(expr: Column) -> Column:
    """Make Spark generate a separate Java method for an expression without changing its value.

    Spark inlines a whole projection into one method, and the JVM does not JIT-compile methods over
    8 KB, a limit that a few parsers together exceed. Repeating the expression triggers
    subexpression elimination, which evaluates it once in a separate method. This roughly halves
    the runtime for wide fact tables.
    """
    return F.least(expr, expr)
