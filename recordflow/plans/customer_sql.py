"""DuckDB statements that state what the customer-table jobs return."""

DEDUPE_REMOTE_ROWS = "SELECT DISTINCT * FROM crm_customers"

PREVIEW = "SELECT * FROM crm_customers ORDER BY customer_id LIMIT 10"

# Email, TAB, city; a null side left out; no line when both are null.
WRITE_KEY_VALUES = """
SELECT CASE WHEN email IS NULL THEN city WHEN city IS NULL THEN email
            ELSE email || chr(9) || city END AS line
FROM crm_customers WHERE email IS NOT NULL OR city IS NOT NULL
"""

WRITE_COMPRESSED = f"""
SELECT codec, line FROM ({WRITE_KEY_VALUES}) k,
  (VALUES ('gzip'), ('bzip2'), ('deflate'), ('lz4'), ('snappy')) c(codec)
"""


def _column_profile(table: str, column: str, kind: str) -> str:
    whole, text = kind == "BIGINT", kind == "VARCHAR"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*)::BIGINT AS n_rows,
       (COUNT(*) - COUNT({column}))::BIGINT AS n_null, COUNT(DISTINCT {column})::BIGINT AS n_distinct,
       (SELECT COALESCE(MAX(n), 0) FROM (
          SELECT COUNT(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}))::BIGINT AS top_count,
       {f"MIN({column})" if whole else "NULL::BIGINT"} AS min_int, {f"MAX({column})" if whole else "NULL::BIGINT"} AS max_int,
       {f"MAX(strlen({column}))::BIGINT" if text else "NULL::BIGINT"} AS max_bytes
FROM {table}
"""


_REMOTE_COLUMNS = {
    "crm_customers": {
        "BIGINT": "customer_id", "VARCHAR": "full_name email city segment note", "DOUBLE": "balance",
        "TIMESTAMP": "created_at updated_at",
    },
    "crm_accounts": {
        "BIGINT": "account_id", "VARCHAR": "account_ref memo", "DOUBLE": "balance daily_rate", "TIMESTAMP": "opened_at",
    },
}
REMOTE_COLUMN_PROFILE = "UNION ALL".join(
    _column_profile(table, column, kind)
    for table, kinds in _REMOTE_COLUMNS.items()
    for kind, columns in kinds.items()
    for column in columns.split()
)
