"""Money parsing as native column expressions (no Python UDF).

Amounts are exact ``decimal(18,2)``; a sum is cast back to that type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Balance text on a PO line: "Available: $" then a comma-grouped number.
AVAILABLE_PATTERN = r"Available: \$(\d{1,3}(?:,\d{3})*(?:\.\d+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove white space at both ends, including tabs and Unicode spaces."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def try_parse_money(c: Column | str) -> Column:
    """As :func:`parse_money`, but text that is no amount gives null."""
    bare = F.translate(strip_edges(c), "$,", "")
    signed = F.when(
        bare.contains("("), F.concat(F.lit("-"), F.translate(bare, "()", ""))
    ).otherwise(bare)
    return signed.try_cast(MONEY)


def parse_money(c: Column | str) -> Column:
    """Accounting text to ``decimal(18,2)``.

    ``$`` and ``,`` are removed; text containing ``(`` loses its parentheses and
    is negated, so ``($1,234.50)`` is -1234.50 and ``-$5`` is -5.00. Null stays
    null. Any other text fails the job, whether ANSI mode is on or off, as a bad amount
    must never be billed silently.
    """
    failure = F.raise_error(F.concat(F.lit("unparseable amount text: "), _col(c)))
    return F.coalesce(try_parse_money(c), F.when(_col(c).isNotNull(), failure.cast(MONEY)))


def extract_available(c: Column | str) -> Column:
    """The remaining balance in ``Available: $1,234.50`` text.

    Only the comma-grouped form is read: ``Available: $12345.67`` yields 123.00
    and a negative or missing amount yields null.
    """
    found = F.regexp_extract(_col(c), AVAILABLE_PATTERN, 1)
    return F.translate(F.nullif(found, F.lit("")), ",", "").cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of amounts kept at ``decimal(18,2)``; 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)
