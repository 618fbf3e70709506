"""Column expressions shared by the jobs; all run inside the JVM."""

from logloom.functions.text import (
    ASCII_SPACE_RUN,
    BLANK_CHARS,
    classify_line,
    decode_utf8,
    is_blank,
    is_error_line,
    is_normal_line,
    parse_log_line,
    trim_control,
)
