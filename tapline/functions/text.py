"""Text column expressions: tokenizing, field splitting and number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"
ASCII_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
NOT_ASCII_WHITESPACE = r"[^ \t\n\x0B\f\r]"
# Control characters and space, the set Java's String.trim removes.
CONTROL_OR_SPACE = r"[\x00-\x20]"
# Anchored with \A and \z: in Java regex "$" also matches before a final
# line terminator, which would let "12\r" pass or strip commas before a CR.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def tokenize(text) -> Column:
    """Split at every single ASCII whitespace character.

    Empty tokens at the start or between two separators stay, trailing
    empty tokens are dropped; text of only whitespace has no tokens, an
    empty text has one empty token and a null text gives null.
    """
    c = as_col(text)
    stripped = F.rtrim(c, F.lit(ASCII_WHITESPACE_CHARS))
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ASCII_WHITESPACE)))


def has_token(text) -> Column:
    """True when ``tokenize`` gives at least one token: the text is empty
    (one empty token) or holds a character other than ASCII whitespace.
    Decided without splitting the text."""
    c = as_col(text)
    return c.isNotNull() & ((c == "") | c.rlike(NOT_ASCII_WHITESPACE))


def token_pattern(word: str) -> str:
    """A regex matching ``word`` exactly where it is a whole token: at the
    start or after an ASCII whitespace character, and at the end or before one."""
    return rf"(?<!{NOT_ASCII_WHITESPACE}){re.escape(word)}(?!{NOT_ASCII_WHITESPACE})"


def count_token(text, word: str) -> Column:
    """How many tokens of ``text`` equal ``word``, without splitting the text.

    A substring test skips texts that cannot contain the word; the rest are
    scanned once by an anchored pattern.  The empty token needs the split
    itself, and a word holding whitespace is never one token.
    """
    c = as_col(text)
    if word == "":
        return F.size(F.filter(tokenize(c), lambda t: t == "")).cast("long")
    if any(ch in ASCII_WHITESPACE_CHARS for ch in word):
        return F.when(c.isNotNull(), F.lit(0).cast("long"))
    found = F.regexp_count(c, F.lit(token_pattern(word))).cast("long")
    return F.when(F.instr(c, word) > 0, found).otherwise(F.when(c.isNotNull(), F.lit(0).cast("long")))


def contains_token(text, word: str) -> Column:
    """True when some token of ``text`` equals ``word``; stops at the first hit."""
    c = as_col(text)
    if word == "":
        return F.array_contains(tokenize(c), "")
    if any(ch in ASCII_WHITESPACE_CHARS for ch in word):
        return F.lit(False)
    return c.isNotNull() & (F.instr(c, word) > 0) & c.rlike(token_pattern(word))


def strip_quotes(text) -> Column:
    """Delete every double quote; a quoted comma still separates fields."""
    return F.translate(as_col(text), '"', "")


def split_fields(text, sep: str = ",") -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    ``"a,,b,,"`` gives ``[a, "", b]``; a text made only of separators gives
    an empty array and an empty text gives ``[""]``.
    """
    c = as_col(text)
    esc = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc)))


def trim_control(text) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return F.regexp_replace(as_col(text), f"\\A{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\\z", "")


def trim_ascii_whitespace(text) -> Column:
    return F.regexp_replace(as_col(text), f"\\A{ASCII_WHITESPACE}+|{ASCII_WHITESPACE}+\\z", "")


def parse_int_field(text) -> Column:
    """A number field of a delimited line: trimmed of spaces and control
    characters, then an optional sign and digits; null when it is not one."""
    t = trim_control(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_amount(text, digits: int | None = 5) -> Column:
    """Parse a salary amount.

    ASCII whitespace around the text is ignored.  After a leading ``$`` only
    the next ``digits`` characters are read (``$522224`` gives 52222); with
    ``digits=None`` the whole rest is read.  Anything that is not then an
    optional sign and digits gives null.
    """
    t = trim_ascii_whitespace(text)
    dollar = t.startswith("$")
    rest = F.substring(t, 2, digits if digits is not None else 2147483647)
    piece = F.when(dollar, rest).otherwise(t)
    return F.when(piece.rlike(INTEGER_TEXT), piece.try_cast("int"))


def compose_key(*parts, sep: str = "*") -> Column:
    """Concatenate fields into one key, e.g. ``url*comp_id*comp_type``.

    Unlike ``concat_ws`` a null part makes the key null, so distinct rows
    never collide on a key that silently skipped a field.
    """
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(as_col(p))
    return F.concat(*cols)


def first_line(text) -> Column:
    """The text before the first LF; the whole text when there is none."""
    return F.substring_index(as_col(text), "\n", 1)
