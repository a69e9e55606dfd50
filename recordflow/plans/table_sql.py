"""DuckDB statements that state what the t1 statement-log jobs return."""

_ROWS = """
WITH e AS (
  SELECT stmt_id, kind, issued_at, part_x, part_y, unnest(value_rows) AS v FROM t1_statements
), r AS (
  SELECT stmt_id, kind, issued_at, v.i AS i,
         CASE WHEN kind = 'insert' THEN v.x ELSE part_x END AS x,
         CASE WHEN kind = 'insert' THEN v.y ELSE part_y END AS y
  FROM e
), ow AS (
  SELECT part_x, part_y, max((issued_at, stmt_id)) AS last
  FROM t1_statements WHERE kind = 'overwrite_partition' {kinds} GROUP BY part_x, part_y
)
"""


def _replay(kinds: tuple[str, ...]) -> str:
    in_list = ", ".join(f"'{k}'" for k in kinds)
    return (
        _ROWS.format(kinds=f"AND kind IN ({in_list})")
        + f"""
SELECT r.i, r.x, r.y FROM r LEFT JOIN ow ON r.x IS NOT DISTINCT FROM ow.part_x AND r.y IS NOT DISTINCT FROM ow.part_y
WHERE r.kind IN ({in_list}) AND (ow.last IS NULL OR (r.issued_at, r.stmt_id) >= ow.last)
"""
    )


OVERWRITE_PARTITION = _replay(("overwrite_partition",))
APPEND_TO_PARTITION = _replay(("append_partition",))
INSERT_DYNAMIC = _replay(("insert",))
REPLAY_T1_STATEMENTS = _replay(("overwrite_partition", "append_partition", "insert"))
T1_PARTITION_COUNTS = f"""
SELECT x, y, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE i IS NULL) AS n_null_i
FROM ({REPLAY_T1_STATEMENTS}) GROUP BY x, y
"""
