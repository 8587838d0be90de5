"""Counter coercion and the percentage gaps between feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.functions.ids import WHITE_SPACE

_INF = float("inf")

# Characters a plain written number can contain: digits, sign, point, exponent
# and the ASCII white space that the numeric cast trims.
_NUMBER_CHARS = "0123456789+-.eE \t\n\r\f\v"


def _plain_number(text: Column) -> Column:
    """The value of text that is a plain number, else NULL.

    A sign, digits, a fraction and an exponent make a plain number. The cast alone
    also accepts ``NaN``, ``Infinity``, hexadecimal and a trailing ``d``/``f``,
    which all need a character outside ``_NUMBER_CHARS``. A character-set test
    is much cheaper per value than a regular expression.
    """
    return F.when(F.translate(text, _NUMBER_CHARS, "") == "", text.try_cast("double"))


def coerce_metric(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """A counter as a finite double; anything unusable counts as 0.

    Text must look like a plain number (sign, digits, optional fraction and
    exponent, outer spaces allowed); ``junk``, ``NaN``, ``inf``, ``12d`` and
    ``1,234`` give 0. Numbers keep their value, NULL/NaN/infinity give 0, and
    negatives and fractions are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        value = _plain_number(c)
    else:
        value = c.cast("double")
    return F.when(value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(_INF)), F.lit(0.0)).otherwise(value)


def metric_state(col: Column | str, dtype: T.DataType = T.StringType()) -> Column:
    """How a raw counter coerces: ``missing``, ``unusable`` or ``number``."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        missing = c.isNull() | (F.btrim(c, F.lit(WHITE_SPACE)) == "")
        value = _plain_number(c)
        usable = value.isNotNull() & (F.abs(value) != F.lit(_INF))
    else:
        d = c.cast("double")
        missing = c.isNull()
        usable = ~F.isnan(d) & (F.abs(d) != F.lit(_INF))
    return F.when(missing, F.lit("missing")).when(usable, F.lit("number")).otherwise(F.lit("unusable"))


def discrepancy_pct(base: Column | str, other: Column | str) -> Column:
    """``(base - other) / base * 100``, signed and unrounded; NULL when base is 0."""
    b = F.col(base) if isinstance(base, str) else base
    o = F.col(other) if isinstance(other, str) else other
    return F.when(b != 0, (b - o) / b * 100)


def rounded_pct(base: Column | str, other: Column | str) -> Column:
    """:func:`discrepancy_pct` rounded to 2 places, ties to even, never ``-0.0``."""
    return F.rint(discrepancy_pct(base, other) * 100) / 100 + F.lit(0.0)


def discrepancy_pct_sql(base: str, other: str) -> str:
    """:func:`discrepancy_pct` as SQL text over two column names.

    Wide projections (ten gaps, fifteen masked metrics) are built from text so
    each column costs one call into the JVM instead of one per operator.
    """
    return f"CASE WHEN {base} <> 0 THEN ({base} - {other}) / {base} * 100 END"


def rounded_pct_sql(base: str, other: str) -> str:
    """:func:`rounded_pct` as SQL text over two column names."""
    return f"rint(({discrepancy_pct_sql(base, other)}) * 100) / 100 + 0.0D"
