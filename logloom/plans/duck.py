"""DuckDB SQL fragments shared by the DuckDB statements beside each job.

These restate, in plain SQL over the raw tables, the decoding and line
classes the Spark jobs implement, so each job can be checked against an
independent engine.
"""

from __future__ import annotations

from logloom.functions.text import BLANK_CHARS

_CONT = "[89AB][0-9A-F]"  # a continuation byte, as two hex digits
# Well-formed UTF-8 sequences, on the hex spelling of the bytes.
_VALID = "|".join([
    "[0-7][0-9A-F]",
    "C[2-9A-F]" + _CONT,
    "D[0-9A-F]" + _CONT,
    "E0[AB][0-9A-F]" + _CONT,
    "E[1-9A-CEF]" + _CONT * 2,
    "ED[89][0-9A-F]" + _CONT,
    "F0[9AB][0-9A-F]" + _CONT * 2,
    "F[1-3]" + _CONT * 3,
    "F48[0-9A-F]" + _CONT * 2,
])
# Truncated sequences (maximal subparts of two or three bytes), longest first.
_PREFIX = "|".join([
    "F0[9AB][0-9A-F]" + _CONT,
    "F[1-3]" + _CONT * 2,
    "F48[0-9A-F]" + _CONT,
    "E0[AB][0-9A-F]",
    "E[1-9A-CEF]" + _CONT,
    "ED[89][0-9A-F]",
    "F0[9AB][0-9A-F]",
    "F[1-3]" + _CONT,
    "F48[0-9A-F]",
])
_UNIT = f"{_VALID}|{_PREFIX}|[0-9A-F]{{2}}"


def decode(col: str) -> str:
    """Bytes to text, each maximal invalid subsequence becoming U+FFFD."""
    return (f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({col}), "
            f"'{_UNIT}'), lambda u: CASE WHEN regexp_full_match(u, '{_VALID}') THEN u "
            f"ELSE 'EFBFBD' END), '')))")


def is_blank(col: str) -> str:
    """SQL test for a blank line (null, empty or only white space)."""
    return f"({col} IS NULL OR NOT regexp_matches({col}, '[^{BLANK_CHARS}]'))"


def line_class(col: str, tag: str = "kestrel") -> str:
    """SQL line class: 'B', 'E', 'N' or 'O'."""
    return (f"CASE WHEN {is_blank(col)} THEN 'B' "
            f"WHEN contains({col}, 'ERROR') THEN 'E' "
            f"WHEN contains({col}, '{tag}') AND contains({col}, '@@') THEN 'N' "
            f"ELSE 'O' END")


ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# The characters U+0000..U+0020, as a DuckDB string expression.
CONTROL_CHARS = "||".join(f"chr({c})" for c in range(0x21))


def trim_control(col: str) -> str:
    """SQL trim of characters up to U+0020 at both ends."""
    return f"trim({col}, {CONTROL_CHARS})"


# Deduplicated, decoded broker records.
DECODED_RECORDS = f"""
rec AS (SELECT DISTINCT topic, part_id, pos, msg_key, msg_value FROM log_records),
dec AS (SELECT topic, part_id, pos, {decode('msg_key')} AS msg_key,
               {decode('msg_value')} AS line FROM rec)"""

# Incidents per (topic, part_id) in the relational form: a segment is the
# run of lines after each normal line; the incident starts at the segment's
# first error line and ends before the normal line that closes the segment.
INCIDENTS = f"""
{DECODED_RECORDS},
cls AS (SELECT *, {line_class('line')} AS c FROM dec),
nb AS (SELECT * FROM cls WHERE c <> 'B'),
seg AS (SELECT *, coalesce(count(*) FILTER (WHERE c = 'N') OVER (PARTITION BY topic, part_id
          ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM nb),
st AS (SELECT *, min(pos) FILTER (WHERE c = 'E') OVER (PARTITION BY topic, part_id, s) AS sp,
              bool_or(c = 'N') OVER (PARTITION BY topic, part_id, s) AS has_n FROM seg),
incidents AS (
  SELECT topic, part_id, sp AS start_pos, max(pos) AS end_pos, count(*) AS n_lines,
         bool_or(has_n) AS closed, string_agg(line, '' ORDER BY pos) AS content,
         (array_agg(msg_key ORDER BY pos))[1] AS first_msg_key
  FROM st WHERE sp IS NOT NULL AND pos >= sp AND c <> 'N'
  GROUP BY topic, part_id, sp),
summ AS (SELECT *, substr(content, 1, 100) AS brief,
                string_split({trim_control('substr(content, 1, 100)')}, ' ')[2] AS log_time
         FROM incidents)"""

DECIMAL = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def number(col: str) -> str:
    """A cell read as a double when it follows the number grammar, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '{DECIMAL}|NaN|[+-]?Infinity') "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


def vector(col: str) -> str:
    """Comma cells, trimmed, empty ones dropped, read as numbers."""
    cells = (f"list_filter(list_transform(string_split({col}, ','), "
             f"lambda c: {trim_control('c')}), lambda c: c <> '')")
    return f"list_transform({cells}, lambda c: {number('c')})"


def vector_valid(col: str, width: int) -> str:
    """SQL test for a vector of exactly ``width`` finite values."""
    return (f"coalesce(len({col}) = {width} AND list_bool_and(list_transform({col}, "
            f"lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))), false)")


# LIBSVM lines with their parse outcome, label and 1-based sparse features.
SVM_PARSED = f"""
svm_t AS (SELECT line_id, {trim_control('line')} AS t FROM svm_lines),
svm_k AS (SELECT *, string_split_regex(t, '[ \\t]+') AS tok FROM svm_t),
svm_p AS (SELECT *, tok[2:] AS pairs FROM svm_k),
svm_v AS (SELECT *,
    list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS BIGINT)) AS idx,
    list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 2) AS DOUBLE)) AS vals,
    coalesce(list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p,
      '[+-]?[0-9]+:({DECIMAL}|NaN|[+-]?Infinity)'))), true) AS pairs_ok
  FROM svm_p),
svm AS (SELECT line_id,
    CASE WHEN t IS NULL OR t = '' THEN 'empty'
         WHEN starts_with(t, '#') THEN 'comment'
         WHEN NOT regexp_full_match(tok[1], '{DECIMAL}') THEN 'bad_label'
         WHEN NOT pairs_ok THEN 'bad_pair'
         WHEN coalesce(list_bool_or(list_transform(idx, lambda i: i IS NULL OR i < 1)), false)
           THEN 'bad_index'
         WHEN idx <> list_sort(idx) OR len(list_distinct(idx)) <> len(idx) THEN 'unsorted'
         WHEN coalesce(list_bool_or(list_transform(vals, lambda v: v < 0 OR isnan(v) OR isinf(v))), false)
           THEN 'bad_value'
         ELSE 'ok' END AS reason,
    TRY_CAST(tok[1] AS DOUBLE) AS label, idx, vals
  FROM svm_v)"""


def bayes(rows: str, d: str) -> str:
    """Multinomial Naive Bayes (smoothing 1) over CTE ``rows`` (id, label, idx,
    vals, is_train) with ``d`` features; defines ``model`` and ``pred``."""
    return f"""
tr AS (SELECT * FROM {rows} WHERE is_train),
te AS (SELECT * FROM {rows} WHERE NOT is_train),
nc AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
ex AS (SELECT label, unnest(idx) AS j, unnest(vals) AS v FROM tr),
sj AS (SELECT label, j, sum(v) AS s FROM ex GROUP BY label, j),
sc AS (SELECT label, sum(s) AS s_c FROM sj GROUP BY label),
grid AS (SELECT label, unnest(range(1, ({d}) + 1)) AS j FROM nc),
th AS (SELECT grid.label, grid.j,
              ln((coalesce(sj.s, 0) + 1) / (coalesce(sc.s_c, 0) + ({d}))) AS theta
       FROM grid LEFT JOIN sj ON sj.label = grid.label AND sj.j = grid.j
                 LEFT JOIN sc ON sc.label = grid.label),
model AS (SELECT label, n_c,
                 ln((n_c + 1) / ((SELECT sum(n_c) FROM nc) + (SELECT count(*) FROM nc))) AS pi,
                 (SELECT list(theta ORDER BY j) FROM th WHERE th.label = nc.label) AS theta
          FROM nc),
classes AS (SELECT list({{'c': label, 'pi': pi}} ORDER BY label) AS cs FROM model),
tex AS (SELECT id, unnest(idx) AS j, unnest(vals) AS v FROM te),
dot AS (SELECT tex.id, th.label, sum(tex.v * th.theta) AS s
        FROM tex JOIN th ON th.j = tex.j GROUP BY tex.id, th.label),
per AS (SELECT id, label AS truth, unnest((SELECT cs FROM classes)) AS m FROM te),
rawl AS (SELECT per.id, per.truth, per.m.c AS c, per.m.pi + coalesce(dot.s, 0) AS r
         FROM per LEFT JOIN dot ON dot.id = per.id AND dot.label = per.m.c),
rawm AS (SELECT *, max(r) OVER (PARTITION BY id) AS top FROM rawl),
pred AS (SELECT id, any_value(truth) AS label, list(r ORDER BY c) AS raw,
                list(exp(r - top) ORDER BY c) AS e, arg_max(c, [r, -c]) AS prediction
         FROM rawm GROUP BY id)"""
