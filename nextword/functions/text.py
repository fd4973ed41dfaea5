"""String expressions: the n-gram acceptance filter, tab-separated fields and strict numbers.

Everything here returns a Column built from Spark's own functions, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextword.schemas import HEBREW_LETTERS

# Whole-string anchors: Java's `$` would also match before a final line feed.
_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# Decimal or exponent text of a double, or the special values Java prints.
_DOUBLE_TEXT = r"\A[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ngram_pattern(n: int | None, letter: str = HEBREW_LETTERS, min_len: int = 2) -> str:
    """Regex accepting exactly `n` words of `min_len`+ letters joined by single spaces.

    Trailing spaces are allowed (they are trimmed later); leading, doubled or other
    white space is not. `n=None` accepts any positive number of words.
    """
    if n is not None and n < 1:
        raise ValueError("an n-gram has at least one word")
    word = f"{letter}{{{min_len},}}"
    if n is None:
        rest = f"(?: {word})*"
    elif n == 1:
        rest = ""
    else:
        rest = f"(?: {word}){{{n - 1}}}"
    return rf"\A{word}{rest} *\z"


def accepted(ngram: Column | str, n: int, letter: str = HEBREW_LETTERS, min_len: int = 2) -> Column:
    """True when the n-gram passes the alphabet, length and word-count test for order `n`."""
    return _col(ngram).rlike(ngram_pattern(n, letter, min_len))


def word_count(text: Column | str) -> Column:
    """Number of words of a string whose words are separated by single spaces."""
    t = _col(text)
    return F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit(""))) + 1


def accepted_for_order(
    ngram: Column | str, order_n: Column | str, letter: str = HEBREW_LETTERS, min_len: int = 2
) -> Column:
    """Acceptance test whose order comes from a column (one table holding several orders)."""
    g = _col(ngram)
    return g.rlike(ngram_pattern(None, letter, min_len)) & (word_count(rtrim_spaces(g)) == _col(order_n))


def rtrim_spaces(text: Column | str) -> Column:
    """Remove trailing U+0020 spaces only (Spark's rtrim touches no other character)."""
    return F.rtrim(_col(text))


def has_tab(line: Column | str) -> Column:
    return F.instr(_col(line), "\t") > 0


def before_first_tab(line: Column | str) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.substring_index(_col(line), "\t", 1)


def after_first_tab(line: Column | str) -> Column:
    """Text after the first tab, or NULL when the line has none."""
    ln = _col(line)
    pos = F.instr(ln, "\t")
    return F.when(pos > 0, ln.substr(pos + 1, F.length(ln)))


def tab_fields(line: Column | str) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept."""
    return F.split(_col(line), "\t", -1)


def strict_long(text: Column | str, signed: bool = False) -> Column:
    """Parse base-10 ASCII digits into a 64-bit integer; NULL for anything else or overflow."""
    t = _col(text)
    return F.when(t.rlike(_SIGNED_DIGITS if signed else _DIGITS), t.try_cast("bigint"))


def strict_int(text: Column | str, signed: bool = False) -> Column:
    """Parse base-10 ASCII digits into a 32-bit integer; NULL for anything else or overflow."""
    t = _col(text)
    return F.when(t.rlike(_SIGNED_DIGITS if signed else _DIGITS), t.try_cast("int"))


def java_double(text: Column | str) -> Column:
    """Parse double text as Java prints it (`0.5`, `1.2E-4`, `Infinity`, `NaN`); NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(_DOUBLE_TEXT), t.try_cast("double"))


def is_finite_decimal(text: Column | str) -> Column:
    """True for decimal text with an optional exponent that names a finite double."""
    t = _col(text)
    return t.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(E[+-]?[0-9]+)?\z") & ~F.isnan(
        t.try_cast("double")
    ) & (F.abs(t.try_cast("double")) != float("inf"))


def double_text(value: Column | str) -> Column:
    """Shortest text that reads back to the same double, in Java's style (`1.2E-4`, `0.5`)."""
    return _col(value).cast("string")
