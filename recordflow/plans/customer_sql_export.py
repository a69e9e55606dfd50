"""DuckDB statement that states the delimited export of the customer table."""

_COLUMNS = [
    ("customer_id", "CAST(customer_id AS VARCHAR)"),
    ("full_name", "full_name"),
    ("email", "email"),
    ("city", "city"),
    ("segment", "segment"),
    ("balance", "CAST(balance AS VARCHAR)"),
    ("note", "note"),
    ("created_at", "strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')"),
    ("updated_at", "strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')"),
]

# Dialect name, delimiter expression, quoted (True) or escaped (False).
_DIALECTS = [
    ("DEFAULT", "','", True),
    ("EXCEL", "','", True),
    ("MYSQL", "chr(9)", False),
    ("RFC4180", "','", True),
    ("TDF", "chr(9)", True),
]


def _quoted(v: str, delim: str) -> str:
    needs = (
        f"{v} = '' OR contains({v}, {delim}) OR contains({v}, '\"') OR contains({v}, chr(13)) "
        f"OR contains({v}, chr(10)) OR left({v}, 1) <= '#' OR right({v}, 1) <= ' '"
    )
    return f"CASE WHEN {v} IS NULL THEN '' WHEN {needs} THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"


def _escaped(v: str) -> str:
    inner = f"replace(replace(replace(replace({v}, '\\', '\\\\'), chr(9), '\\' || chr(9)), chr(10), '\\n'), chr(13), '\\r')"
    return f"COALESCE({inner}, '')"


def _records() -> str:
    parts = []
    for name, delim, quoted in _DIALECTS:
        fields = [(_quoted(expr, delim) if quoted else _escaped(expr)) for _, expr in _COLUMNS]
        record = f" || {delim} || ".join(f"({f})" for f in fields)
        parts.append(f"SELECT '{name}' AS dialect, customer_id, {record} AS record FROM crm_customers")
    return "\nUNION ALL\n".join(parts)


EXPORT_DELIMITED = _records()
