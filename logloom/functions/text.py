"""Text predicates, decoding and tokenising for log lines.

Everything here builds a ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a line blank: the JVM's notion of white space
# (Character.isWhitespace) - U+0009..U+000D, U+001C..U+001F, and the Unicode
# space, line and paragraph separators - except the no-break spaces U+00A0,
# U+2007 and U+202F.
BLANK_CHARS = ("\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}"
               "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}")
NOT_BLANK_RE = f"[^{BLANK_CHARS}]"

# ASCII white space used to split a line into tokens: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Characters U+0000..U+0020, removed from both ends by a "trim".
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

DEFAULT_TAG = "kestrel"
DEFAULT_ERROR_MARKER = "ERROR"
DEFAULT_NORMAL_MARKER = "@@"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes to text; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c) -> Column:
    """True when the bytes are well-formed UTF-8; null stays null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def is_blank(c) -> Column:
    """Null, empty, or only white space (no-break spaces are not blank)."""
    c = _col(c)
    return c.isNull() | ~c.rlike(NOT_BLANK_RE)


def trim_control(c) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_error_line(c, error_marker: str = DEFAULT_ERROR_MARKER) -> Column:
    """Case-sensitive substring test; a null line is never an error."""
    return F.coalesce(_col(c).contains(error_marker), F.lit(False))


def is_normal_line(c, tag: str = DEFAULT_TAG, error_marker: str = DEFAULT_ERROR_MARKER,
                   normal_marker: str = DEFAULT_NORMAL_MARKER) -> Column:
    """An ordinary application line: carries the tag and '@@', no error marker."""
    c = _col(c)
    return F.coalesce(c.contains(tag) & c.contains(normal_marker) & ~c.contains(error_marker),
                      F.lit(False))


def classify_line(c, tag: str = DEFAULT_TAG, error_marker: str = DEFAULT_ERROR_MARKER,
                  normal_marker: str = DEFAULT_NORMAL_MARKER) -> Column:
    """One of 'B' (blank), 'E' (error), 'N' (normal) or 'O' (other)."""
    return (F.when(is_blank(c), F.lit("B"))
            .when(is_error_line(c, error_marker), F.lit("E"))
            .when(is_normal_line(c, tag, error_marker, normal_marker), F.lit("N"))
            .otherwise(F.lit("O")))


def parse_log_line(c, error_marker: str = DEFAULT_ERROR_MARKER) -> Column:
    """Date token, time token, error flag and the unchanged line, as a struct.

    A blank line or one of at most 3 characters gives a null struct.  Tokens
    come from splitting on runs of ASCII white space, so leading white space
    yields an empty first token; a missing or empty second token is null.
    """
    c = _col(c)
    tokens = F.split(c, ASCII_SPACE_RUN)
    log_time = F.get(tokens, 1)
    parsed = F.struct(
        F.get(tokens, 0).alias("log_date"),
        F.when(log_time != "", log_time).alias("log_time"),
        c.contains(error_marker).alias("is_error"),
        c.alias("content"),
    )
    return F.when(~is_blank(c) & (F.length(c) > 3), parsed)
