"""DuckDB statements that state what the pair-line jobs return.

They run over the same parquet tables registered as views under their own
names and serve as independent checks of the Spark jobs in ``pair_jobs``.
"""

# Tokens, their 32-bit values and each line's status, as the pair parser defines them.
CLASSIFIED_PAIR_LINES = r"""
WITH tok AS (
  SELECT src_file, byte_offset, line, landed_at,
         regexp_extract(line, '^[ \t\n\r\f]*([^ \t\n\r\f]+)', 1) AS t1,
         regexp_extract(line, '^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]+([^ \t\n\r\f]+)', 1) AS t2
  FROM pair_lines
), val AS (
  SELECT *,
    CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(t1, '^([+-]?)0+([0-9])', '\1\2') AS HUGEINT) END AS v1,
    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(t2, '^([+-]?)0+([0-9])', '\1\2') AS HUGEINT) END AS v2
  FROM tok
), cls AS (
  SELECT src_file, byte_offset, line, landed_at,
    CASE WHEN t1 = '' THEN 'blank'
         WHEN v1 IS NULL OR v1 NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_first'
         WHEN t2 <> '' AND (v2 IS NULL OR v2 NOT BETWEEN -2147483648 AND 2147483647) THEN 'bad_second'
         ELSE 'valid' END AS status,
    v1, v2
  FROM val
)
"""

VALID_PAIRS = (
    CLASSIFIED_PAIR_LINES
    + """, pairs AS (
  SELECT src_file, byte_offset, CAST(v1 AS INTEGER) AS first_key,
         CAST(COALESCE(v2, 0) AS INTEGER) AS second_key, landed_at
  FROM cls WHERE status = 'valid'
)
"""
)

PARSE_INT_PAIRS = VALID_PAIRS + "SELECT src_file, byte_offset, first_key, second_key FROM pairs"

QUARANTINE_PAIR_LINES = (
    CLASSIFIED_PAIR_LINES
    + "SELECT src_file, byte_offset, line, status AS reason FROM cls WHERE status IN ('bad_first', 'bad_second')"
)

PAIR_FILE_LINE_COUNTS = (
    CLASSIFIED_PAIR_LINES
    + """
SELECT src_file, COUNT(*) AS n_rows, COUNT(DISTINCT byte_offset) AS n_lines,
       SUM(CASE WHEN status = 'blank' THEN 1 ELSE 0 END)::BIGINT AS n_blank,
       SUM(CASE WHEN status IN ('bad_first', 'bad_second') THEN 1 ELSE 0 END)::BIGINT AS n_malformed,
       SUM(CASE WHEN status = 'valid' THEN 1 ELSE 0 END)::BIGINT AS n_valid,
       MAX(byte_offset) AS max_offset, MIN(landed_at) AS landed_at
FROM cls GROUP BY src_file
"""
)

PAIR_LINES_SUMMARY = (
    CLASSIFIED_PAIR_LINES
    + """
SELECT COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pair_lines)) AS n_distinct,
       COUNT(DISTINCT src_file) AS n_files,
       SUM(CASE WHEN status = 'blank' THEN 1 ELSE 0 END)::BIGINT AS n_blank,
       SUM(CASE WHEN status IN ('bad_first', 'bad_second') THEN 1 ELSE 0 END)::BIGINT AS n_malformed,
       SUM(CASE WHEN status = 'valid' THEN 1 ELSE 0 END)::BIGINT AS n_valid
FROM cls
"""
)

DEDUPE_REPLAYED_LINES = "SELECT DISTINCT src_file, byte_offset, line, landed_at FROM pair_lines"

LATE_PAIR_FILES = r"""
WITH f AS (
  SELECT src_file,
         strptime(regexp_extract(src_file, 'batch=([0-9]{8})', 1), '%Y%m%d')::DATE AS batch_date,
         MIN(landed_at) AS landed_at, COUNT(DISTINCT byte_offset) AS n_lines
  FROM pair_lines GROUP BY src_file
)
SELECT src_file, batch_date, landed_at,
       CAST(landed_at::DATE - batch_date AS INTEGER) AS days_late, n_lines
FROM f WHERE landed_at::DATE > batch_date
"""

WRITE_LINES = "SELECT line FROM pair_lines"

SECONDARY_SORT = (
    VALID_PAIRS
    + """
SELECT first_key, second_key,
       ROW_NUMBER() OVER (PARTITION BY first_key ORDER BY second_key) AS pos
FROM pairs
"""
)

SORTED_GROUPS = (
    VALID_PAIRS
    + "SELECT first_key, LIST(second_key ORDER BY second_key) AS second_keys FROM pairs GROUP BY first_key"
)

PAIR_GROUP_SIZES = (
    VALID_PAIRS
    + """
SELECT first_key, COUNT(*) AS n_pairs, MIN(second_key) AS min_second, MAX(second_key) AS max_second,
       COUNT(*) / (SELECT COUNT(*) FROM pairs)::DOUBLE AS share
FROM pairs GROUP BY first_key
"""
)

# The multiply-by-127 shard of a first key, wrapped at 32 bits, for n shards.
_SHARD = "CAST(abs(((CAST(first_key AS BIGINT) * 127 + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648) % {n} AS INTEGER)"

SHARD_BY_KEY = (
    VALID_PAIRS
    + f"SELECT first_key, {_SHARD.format(n=3)} AS shard, COUNT(*) AS n_pairs FROM pairs GROUP BY first_key"
)

SHARD_LOAD = (
    VALID_PAIRS
    + f"""
, k AS (SELECT first_key, {_SHARD.format(n=64)} AS shard, COUNT(*) AS n FROM pairs GROUP BY first_key),
s AS (SELECT shard, COUNT(*) AS n_keys, SUM(n) AS n_pairs,
             arg_max(first_key, (n, -CAST(first_key AS BIGINT))) AS largest_key
      FROM k GROUP BY shard)
SELECT r.shard::INTEGER AS shard, COALESCE(n_keys, 0)::BIGINT AS n_keys, COALESCE(n_pairs, 0)::BIGINT AS n_pairs,
       (COALESCE(n_keys, 0) + COALESCE(n_pairs, 0))::BIGINT AS n_lines, largest_key
FROM range(64) r(shard) LEFT JOIN s ON s.shard = r.shard
"""
)

SECONDARY_SORT_REPORT = (
    VALID_PAIRS
    + f"""
, p AS (SELECT first_key, second_key, {_SHARD.format(n=3)} AS shard FROM pairs)
SELECT shard, first_key,
       ROW_NUMBER() OVER (PARTITION BY first_key ORDER BY second_key) AS line_no,
       CAST(first_key AS VARCHAR) || chr(9) || CAST(second_key AS VARCHAR) AS line
FROM p
UNION ALL
SELECT DISTINCT shard, first_key, 0 AS line_no, repeat('-', 48) AS line FROM p
"""
)

EXACT_RANGE_SHARD_BOUNDS = (
    VALID_PAIRS
    + """
, n AS (SELECT COUNT(*) AS t FROM pairs),
ranked AS (SELECT first_key, second_key, ROW_NUMBER() OVER (ORDER BY first_key, second_key) AS rn FROM pairs),
b AS (SELECT CAST(range AS INTEGER) AS boundary, CAST(floor(range * t / 16) AS BIGINT) AS n_before FROM range(1, 16), n)
SELECT boundary, first_key AS bound_first, second_key AS bound_second, n_before
FROM b JOIN ranked ON ranked.rn = b.n_before + 1
"""
)

INCREMENTAL_SORTED_GROUPS = (
    VALID_PAIRS
    + """
SELECT first_key, LIST(second_key ORDER BY second_key) AS second_keys,
       bool_or(landed_at >= TIMESTAMP '2026-04-15 00:00:00') AS updated_in_merge
FROM pairs GROUP BY first_key
"""
)

APPROX_DISTINCT_FIRST_KEYS_EXACT = VALID_PAIRS + "SELECT COUNT(DISTINCT first_key) AS distinct_keys, COUNT(*) AS n_pairs FROM pairs"

STREAM_PAIR_COUNTS = (
    VALID_PAIRS
    + "SELECT first_key, COUNT(*) AS n_pairs, MAX(landed_at) AS last_landed_at FROM pairs GROUP BY first_key"
)

REPORT_SHARD_SIZES = (
    VALID_PAIRS
    + f"""
, p AS (SELECT {_SHARD.format(n=3)} AS shard, first_key,
               strlen(CAST(first_key AS VARCHAR)) + strlen(CAST(second_key AS VARCHAR)) + 2 AS b FROM pairs),
k AS (SELECT shard, first_key, COUNT(*) AS n, SUM(b) AS b FROM p GROUP BY shard, first_key),
s AS (SELECT shard, COUNT(*) AS g, SUM(n) + COUNT(*) AS l, SUM(b) + COUNT(*) * 49 AS bytes FROM k GROUP BY shard)
SELECT r.shard::INTEGER AS shard, COALESCE(g, 0)::BIGINT AS n_groups, COALESCE(l, 0)::BIGINT AS n_lines,
       COALESCE(bytes, 0)::BIGINT AS n_bytes
FROM range(3) r(shard) LEFT JOIN s ON s.shard = r.shard
"""
)
