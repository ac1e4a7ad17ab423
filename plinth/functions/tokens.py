"""Tokenizer expressions. All three rules are case-sensitive and compare exact
code points; none lower-cases, stems or normalises Unicode.

* ``whitespace`` – maximal runs of characters other than space, tab, LF, CR and
  form feed. A vertical tab or a non-ASCII space is part of a token.
* ``space``      – the pieces between single spaces. Adjacent spaces, or a
  leading or trailing space, give an empty token; a blank line gives one.
* ``clean``      – delete the ASCII punctuation marks, split on single spaces and
  drop empty tokens. Tabs, CR and non-ASCII marks stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters deleted by the ``clean`` rule
# (the same set as Python's ``string.punctuation``).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# A whitespace token: a run of anything but space, tab, LF, CR and form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

MODES = ("whitespace", "space", "clean")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace tokens; never holds an empty string."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def space_tokens(text: Column | str) -> Column:
    """Array of the pieces between single spaces, empty pieces kept."""
    return F.split(_col(text), " ", -1)


def strip_punctuation(text: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters."""
    return F.translate(_col(text), ASCII_PUNCTUATION, "")


def clean_tokens(text: Column | str) -> Column:
    """Array of non-empty space-separated pieces after deleting punctuation."""
    return F.filter(F.split(strip_punctuation(text), " ", -1), lambda t: t != "")


def tokens(text: Column | str, mode: str = "whitespace") -> Column:
    """Array of tokens of ``text`` under one of the rules in :data:`MODES`."""
    if mode == "whitespace":
        return whitespace_tokens(text)
    if mode == "space":
        return space_tokens(text)
    if mode == "clean":
        return clean_tokens(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
