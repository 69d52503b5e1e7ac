"""Normalization of symbols and other text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def normalize_symbol_sql(column: str = "symbol") -> str:
    """Return the SQL expression for `normalize_symbol`."""
    escaped = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)
    return f"upper(btrim({column}, '{escaped}'))"


def normalize_symbol(column: str = "symbol") -> Column:
    """Trim and uppercase a ticker symbol. A blank symbol becomes ''."""
    return F.expr(normalize_symbol_sql(column))


def has_text(column: str) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return trim_whitespace(column) != ""
