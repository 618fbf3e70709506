"""Number grammars for delimited and LIBSVM text, as column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the end of the text: a Java "$" would also match
# before a final line break.
# A decimal or scientific number: optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_RE = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"
# The spelled-out non-finite values.
SPECIAL_RE = "^(NaN|[+-]?Infinity)\\z"
INTEGER_RE = "^[+-]?[0-9]+\\z"


def read_number(c: Column, allow_special: bool = True) -> Column:
    """The cell as a double when it follows the grammar, else null."""
    ok = c.rlike(DECIMAL_RE)
    if allow_special:
        ok = ok | c.rlike(SPECIAL_RE)
    return F.when(ok, c.try_cast("double"))


def is_finite(c: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def double_array(values) -> Column:
    """A constant array<double>.

    Built as ``from_json`` of one string literal, which the optimizer folds
    into a single array literal: one call into the JVM however long the
    array is, and an exact round trip of every double (NaN and infinities
    included).
    """
    text = json.dumps([float(v) for v in values])
    return F.from_json(F.lit(text), "array<double>")
