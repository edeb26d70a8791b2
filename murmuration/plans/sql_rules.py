"""Shared DuckDB fragments: the text rules restated in SQL, for the reference SQL beside each job.

The fragments restate the tokenising and normalising rules in plain SQL over
views named after the tables (statuses, lexicon_lines, tracked_terms, ...).
"""

# Word lists as three SQL lists, one row.
LISTS_CTE = r"""
lex AS (SELECT DISTINCT list, word FROM lexicon_lines WHERE word IS NOT NULL),
lists AS (
  SELECT coalesce(list(word) FILTER (WHERE list = 'stop'), []::VARCHAR[]) AS stop,
         coalesce(list(word) FILTER (WHERE list = 'positive'), []::VARCHAR[]) AS pos,
         coalesce(list(word) FILTER (WHERE list = 'negative'), []::VARCHAR[]) AS neg
  FROM lex)
"""

# Tokens of each status row: split at spaces, trailing empties removed.
TOKENS_EXPR = r"""CASE WHEN text IS NULL THEN []::VARCHAR[]
       WHEN text = '' THEN ['']
       WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(text, ' '), ' ') END"""

LENIENT_EXPR = r"""list_filter(
    list_transform(tokens, lambda w: regexp_replace(regexp_replace(lower(w), '[.,!?"\n]', '', 'g'), '^\W|\W$', '', 'g')),
    lambda w: w <> '' AND NOT list_contains(stop, w))"""

STRICT_EXPR = r"""list_filter(list_transform(tokens, lambda w: lower(w)),
    lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(stop, w))"""

# statuses with tokens, lenient tokens, strict tokens, label and strict score.
SCORED_CTE = LISTS_CTE + r""",
tok AS (SELECT s.*, """ + TOKENS_EXPR + r""" AS tokens FROM statuses s),
norm AS (SELECT t.*, """ + LENIENT_EXPR + r""" AS ltoks, """ + STRICT_EXPR + r""" AS stoks, l.pos, l.neg
         FROM tok t CROSS JOIN lists l),
scored AS (
  SELECT *,
    CASE WHEN sign(len(list_filter(ltoks, lambda w: list_contains(pos, w)))
                   - len(list_filter(ltoks, lambda w: list_contains(neg, w) AND NOT list_contains(pos, w)))) > 0 THEN 'Positive'
         WHEN len(list_filter(ltoks, lambda w: list_contains(pos, w)))
                   - len(list_filter(ltoks, lambda w: list_contains(neg, w) AND NOT list_contains(pos, w))) < 0 THEN 'Negative'
         ELSE 'Neutral' END AS label,
    CAST(coalesce(list_sum(list_transform(stoks, lambda w: CASE WHEN list_contains(pos, w) THEN 1
                                                  WHEN list_contains(neg, w) THEN -1 ELSE 0 END)), 0) AS INTEGER) AS score
  FROM norm)
"""

# Window bounds from an event time, for a window of S seconds.
def window_bounds(ts: str, size_s: int) -> str:
    """DuckDB expressions for (window_start, window_end) of a tumbling window."""
    start = f"(floor(epoch_us({ts}) / {size_s * 1_000_000})::BIGINT * {size_s})"
    return f"to_timestamp({start}) AS window_start, to_timestamp({start} + {size_s}) AS window_end"
