"""Places of patterns in texts as SQL expressions.

A span is a struct (start, stop, value); places count characters, the end is exclusive.
"""

from __future__ import annotations

SPANS = "ARRAY<STRUCT<start:INT,stop:INT,value:STRING>>"


def quoted(pattern: str) -> str:
    """A pattern as an SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans(text: str, pattern: str) -> str:
    """All leftmost, non-overlapping matches of a pattern in a text expression, in order.

    The pieces between the matches give the places. Patterns should use
    possessive quantifiers, so that very long texts need neither deep recursion
    nor repeated scans.
    """
    return spans_by(text, quoted(pattern))


def spans_by(text: str, pattern: str) -> str:
    """Like ``spans``, for a pattern that is itself an SQL expression."""
    return f"""aggregate(
      zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0), (gap, value) -> named_struct('gap', length(gap), 'value', value)),
      named_struct('at', 0, 'found', CAST(array() AS {SPANS})),
      (s, m) -> CASE WHEN m.value IS NULL THEN s ELSE named_struct(
        'at', s.at + m.gap + length(m.value),
        'found', concat(s.found, array(named_struct('start', s.at + m.gap, 'stop', s.at + m.gap + length(m.value), 'value', m.value)))) END,
      s -> s.found)"""


def listed(spans: str) -> str:
    """Spans (kind, start, stop) as ``kind:start:stop`` joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
