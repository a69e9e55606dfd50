"""DuckDB statements that state what the landing-listing jobs return."""

# Data files: not a directory, not empty, no path component starting with '_' or '.'.
_DATA_FILES = "SELECT * FROM landing_files WHERE NOT is_dir AND size_bytes > 0 AND NOT regexp_matches(path, '(^|/)[_.]')"

FILE_INVENTORY = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS name, size_bytes AS length, modified_at
FROM ({_DATA_FILES})
"""

DIRECTORY_SIZES = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, COUNT(*) AS n_files,
       SUM(size_bytes)::BIGINT AS total_bytes, MAX(modified_at) AS newest
FROM ({_DATA_FILES}) GROUP BY 1
"""

STALE_STAGING_FILES = """
SELECT path, regexp_extract(path, '^(.*?)/_temporary(/|$)', 1) AS output_dir, size_bytes
FROM landing_files WHERE NOT is_dir AND regexp_matches(path, '/_temporary(/|$)')
"""
