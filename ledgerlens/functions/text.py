"""Text normalisation used to compare descriptions, sectors and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals folded to plain letters, position by position.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# Unicode White_Space characters, removed from both ends of ids and texts.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware); null stays null.

    A character-set trim, not a regular expression, so it stays cheap on every
    line of the largest tables.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalise(c: Column | str) -> Column:
    """Null to '', upper case, strip the ends, fold Latin accents.

    Inner spaces and punctuation are kept, so 'JUROS S/ CAPITAL' stays as is.
    """
    return F.translate(strip(F.upper(F.coalesce(_col(c), F.lit("")))), ACCENTED, PLAIN)


def contains_any(c: Column, words) -> Column:
    """True when ``c`` contains any of ``words`` as a substring."""
    out = None
    for w in words:
        term = c.contains(w)
        out = term if out is None else (out | term)
    return out


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text read as a plain decimal ('-12', '3.50', '.5'), else null.

    'NA', '', '1.234,56', 'NaN' and exponents all give null.
    """
    t = strip(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Trimmed text read as an integer, null when it is not one or overflows."""
    t = strip(c)
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
