"""ID cleaning: every feed and the crosswalk meet on these normalized strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters: ASCII tab to carriage return, space,
# next line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Outer white space of any of these kinds is stripped.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_id(col: Column | str) -> Column:
    """Remove every comma, strip outer white space; empty or ``nan`` becomes NULL.

    Case, inner characters and leading zeros stay: ``1,613,502`` gives
    ``1613502``, ``007`` stays ``007``. Applying it twice changes nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.btrim(F.replace(c.cast("string"), F.lit(","), F.lit("")), F.lit(WHITE_SPACE))
    return F.when((cleaned != "") & (F.lower(cleaned) != "nan"), cleaned)


def id_text(col: Column | str, dtype: T.DataType) -> Column:
    """Render an ID column of any type as normalized text.

    Integers become their decimal digits; whole-valued fractional numbers lose the
    ``.0`` a spreadsheet export adds (``426439118.0`` gives ``426439118``); text is
    normalized as it is, never reinterpreted as a number.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.IntegralType):
        return c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (~F.isnan(c)) & (c == F.floor(c))
        return F.when(whole, c.cast("decimal(38,0)").cast("string")).otherwise(
            F.when(~F.isnan(c), c.cast("string"))
        )
    if isinstance(dtype, T.DecimalType):
        return normalize_id(F.when(c == F.floor(c), c.cast("decimal(38,0)")).otherwise(c))
    return normalize_id(c)


def group_key(ads: Column | str, rm: Column | str, creative: Column | str) -> Column:
    """The group a crosswalk line reports under: first non-NULL of ads, rm, creative."""
    return F.coalesce(_c(ads), _c(rm), _c(creative))


def group_kind(ads: Column | str, rm: Column | str, creative: Column | str) -> Column:
    """Which column supplied :func:`group_key`; NULL for an all-blank line."""
    return (
        F.when(_c(ads).isNotNull(), F.lit("ads"))
        .when(_c(rm).isNotNull(), F.lit("rm"))
        .when(_c(creative).isNotNull(), F.lit("creative"))
    )


def id_label(ids: Column | str) -> Column:
    """Join a sorted ID list with commas; an empty or NULL list gives NULL."""
    joined = F.array_join(_c(ids), ",")
    return F.when(joined != "", joined)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
