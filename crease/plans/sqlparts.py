"""Shared pieces of the DuckDB check SQL that the tests compare each analysis with.

The check SQL runs over views named like the feed tables. It states each
result the plain way (full-row DISTINCT, direct joins) so that it checks the
Spark plans independently.
"""

from __future__ import annotations

# De-duplicated event tables; ``wk.credited`` marks dismissals credited to the bowler.
EVENTS = """
bb AS (SELECT DISTINCT * FROM ball_by_ball),
ex AS (SELECT DISTINCT * FROM extra_runs),
wk AS (
  SELECT w.*, coalesce(lower(trim(o.out_name)) IN
         ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket'), false) AS credited
  FROM (SELECT DISTINCT * FROM wicket_taken) w LEFT JOIN out_type o ON w.kind_out = o.out_id
),
ms AS (SELECT m.match_id, s.season_year FROM matches m JOIN season s ON m.season_id = s.season_id)
"""


def half_up(num: str, den: str, scale: int = 1) -> str:
    """SQL for round_half_up(scale * num / den, 2) on non-negative integers; NULL when den is 0."""
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((200 * {scale} * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / 100 END")
