"""Text framing, tokenising and cleaning as JVM column expressions.

All patterns are Java regular expressions evaluated by Spark, so these functions
run inside the executor JVM on any DataFrame, static or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break as a line-oriented consumer sees it: CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# Counting jobs cut lines, then cut each line at every single space (tabs do not cut).
TOKEN_BREAK = r"\r\n|\r|\n| "
# A word for subscription matching: an optional '#', then Unicode letters, digits or '_'.
WORD = r"#?[\p{L}\p{N}_]+"
# A hashtag word: '#' followed by Unicode letters, digits or '_'.
HASHTAG = r"#[\p{L}\p{N}_]+"
# Producer-side scrub: a mention ('@' and ASCII letters or digits), or one character
# that is neither an ASCII letter, digit, space nor tab glued to a URL.
SCRUB = r"@[A-Za-z0-9]+|[^0-9A-Za-z \t][\p{L}\p{N}_]+://[^\p{IsWhite_Space}\x1c-\x1f]+"
# A run of white space: Unicode white space plus the separator controls U+001C..U+001F.
SPACES = r"[\p{IsWhite_Space}\x1c-\x1f]+"
# Tokens the lexicon scorer looks up: runs of ASCII a-z and apostrophe.
LEX_TOKEN = r"[a-z']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines(text) -> Column:
    """The physical lines of ``text``: n breaks give n+1 lines, empty ones included."""
    return F.split(_col(text), LINE_BREAK, -1)


def tokens(text) -> Column:
    """Tokens as written: lines cut at single spaces, empty tokens included."""
    return F.split(_col(text), TOKEN_BREAK, -1)


def words(text) -> Column:
    """Subscription words of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD), 0)


def hashtags(text) -> Column:
    """Hashtag words of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG), 0)


def clean(text) -> Column:
    """Scrub mentions and glued URLs, then collapse white space and trim."""
    scrubbed = F.regexp_replace(_col(text), SCRUB, " ")
    return F.trim(F.regexp_replace(scrubbed, SPACES, " "))


def lex_tokens(clean_text) -> Column:
    """Scorer tokens of an already cleaned text."""
    return F.regexp_extract_all(F.lower(_col(clean_text)), F.lit(LEX_TOKEN), 0)
