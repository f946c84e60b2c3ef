"""Text cleaning and tokenising as native Column expressions.

Two pipelines exist and their order of steps matters:

* counting (word counts, top words, co-occurrence): ``clean_text`` then lower-case,
  then whitespace tokens (counts) or space-separated pieces (co-occurrence);
* bag of words: ``normalize_headline`` on the raw text, then whitespace terms.

All steps are ``regexp_replace`` / ``split`` / higher-order array functions, so they
run inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive 's (straight or curly apostrophe) and hyphens become a space.
BREAK_PATTERN = "['’]s|-"
# Everything except ASCII letters, digits, underscore and ASCII white space is deleted.
# Characters are listed one by one: Java looks those up in a table, but tries ranges in turn,
# which takes over ten times as long.
DROP_PATTERN = f"[^{string.ascii_letters}{string.digits}_ \\t\\n\\x0B\\f\\r]+"
# After cleaning and lower-casing a token is a maximal run of these characters.
TOKEN_PATTERN = f"[{string.ascii_lowercase}{string.digits}_]+"

# Bag-of-words normalisation patterns, applied in this order after lower-casing.
HANDLE_PATTERN = r"@[\p{L}\p{Nd}]*"
URL_PATTERN = r"http[^\p{Z}\p{C}]+"
TAG_PATTERN = r"(?s)<.+>"
PUNCT_PATTERN = r"[!-/:-@\[-`{-~]+"
DIGIT_PATTERN = "[0-9]+"
SPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
# A stop word counts only as a whole word: not touching a letter, mark, digit or underscore.
WORD_CHAR = r"[\p{L}\p{M}\p{Nd}_]"
# Terms of the bag of words are separated by any white space.
TERM_SPLIT_PATTERN = r"(?U)\s+"


def clean_text(c: Column) -> Column:
    """Break possessives and hyphens into spaces, then drop non-ASCII-word characters.

    Case and white space are kept; null stays null.  ``Kalo's U.S. trip...`` gives
    ``Kalo  US trip``.
    """
    return F.regexp_replace(F.regexp_replace(c, BREAK_PATTERN, " "), DROP_PATTERN, "")


def cleaned_lower(c: Column) -> Column:
    """``clean_text`` followed by lower-casing (only ASCII letters are left to fold)."""
    return F.lower(clean_text(c))


def word_tokens(c: Column) -> Column:
    """Array of whitespace-separated tokens of the cleaned, lower-cased text (null for null)."""
    return F.regexp_extract_all(cleaned_lower(c), F.lit(TOKEN_PATTERN), 0)


def space_pieces(c: Column) -> Column:
    """Distinct pieces of the cleaned, lower-cased text split on the space character only.

    A piece touching a tab or newline keeps it, so it never equals a token.
    """
    return F.array_distinct(F.split(cleaned_lower(c), " "))


def _regex_literal(word: str) -> str:
    """Escape a word for use inside a Java regular expression."""
    special = set("\\.[]{}()*+?^$|&-#~")
    return "".join("\\" + ch if ch in special else ch for ch in word)


def stop_word_pattern(words: Iterable[str]) -> str | None:
    """A regex matching any of ``words`` as a whole word.

    Alternatives are tried in descending order, so at each position the word that sorts
    last wins (``it's`` before ``it``).  Returns None for an empty list.
    """
    unique = sorted({w for w in words if w}, reverse=True)
    if not unique:
        return None
    body = "|".join(_regex_literal(w) for w in unique)
    return f"(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"


def normalize_headline(c: Column, stop_pattern: str | None) -> Column:
    """Bag-of-words normalisation of raw text.

    Lower-case; delete @handles, links and everything from the first ``<`` to the last
    ``>``; delete stop words; delete ASCII punctuation and digits; collapse ASCII white
    space runs to one space (no trimming).  Null gives null.
    """
    out = F.lower(c)
    out = F.regexp_replace(out, HANDLE_PATTERN, "")
    out = F.regexp_replace(out, URL_PATTERN, "")
    out = F.regexp_replace(out, TAG_PATTERN, "")
    if stop_pattern is not None:
        out = F.regexp_replace(out, stop_pattern, "")
    out = F.regexp_replace(out, PUNCT_PATTERN, "")
    out = F.regexp_replace(out, DIGIT_PATTERN, "")
    return F.regexp_replace(out, SPACE_PATTERN, " ")


def bow_terms(normalized: Column, min_len: int = 4) -> Column:
    """Terms of a normalised text: white-space split, keeping terms of ``min_len``+ characters."""
    return F.filter(F.split(normalized, TERM_SPLIT_PATTERN), lambda t: F.length(t) >= min_len)


def delete_punctuation(c: Column) -> Column:
    """ASCII punctuation deleted, leaving no space."""
    return F.regexp_replace(c, PUNCT_PATTERN, "")


def squeeze_space(c: Column) -> Column:
    """Each run of ASCII white space as one space, without trimming."""
    return F.regexp_replace(c, SPACE_PATTERN, " ")


def apply_steps(c: Column, steps: Iterable[Callable[[Column], Column]]) -> Column:
    """``c`` after the given text steps in order; a step is any function from Column to Column."""
    for step in steps:
        c = step(c)
    return c
