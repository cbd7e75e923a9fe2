"""Reference SQL (DuckDB dialect) for the text and reading-file jobs.

Specifications run by the test suite against the jobs in ``files``.
"""

LINES_CTE = r"""
docs AS (
  SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM documents WHERE text IS NOT NULL AND text <> ''
), lines AS (
  SELECT doc_id, unnest(ls) AS line, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no FROM docs
), words AS (
  SELECT unnest(string_split_regex(line, '[ \t\x0B\f]+')) AS word FROM lines
)
"""

LINE_COUNT_SQL = "WITH " + LINES_CTE + "SELECT count(*) AS lines FROM lines"

FIRST_ROW_SQL = "WITH " + LINES_CTE + """
SELECT doc_id, line FROM lines WHERE line_no = 1 ORDER BY doc_id LIMIT 1
"""

MATCHING_LINE_COUNT_SQL = "WITH " + LINES_CTE + """
SELECT 'Spark' AS needle, count(*) FILTER (WHERE contains(line, 'Spark')) AS lines FROM lines
"""

LINES_CONTAINING_SQL = "WITH " + LINES_CTE + """
SELECT doc_id, line_no, line FROM lines WHERE contains(line, 'the')
"""

MAX_WORDS_PER_LINE_SQL = "WITH " + LINES_CTE + """
SELECT CAST(max(len(string_split_regex(line, '[ \t\x0B\f]+'))) AS BIGINT) AS max_words FROM lines
"""

WORD_COUNT_SQL = "WITH " + LINES_CTE + "SELECT word, count(*) AS n FROM words GROUP BY word"

# Reading tokens: split on commas and Unicode white space, empties dropped.
TOKENS_CTE = r"""
files AS (
  SELECT file_id, list_filter(regexp_split_to_array(body,
      '[,\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
      lambda t: t <> '') AS toks
  FROM reading_files WHERE body IS NOT NULL
), tokens AS (
  SELECT file_id, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS position, unnest(toks) AS token FROM files
), readings AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS reading
  FROM tokens
)
"""

PARSE_READINGS_SQL = "WITH " + TOKENS_CTE + """
SELECT file_id, position, token, reading, reading IS NOT NULL AS valid FROM readings
"""

TOKEN_HISTOGRAM_SQL = "WITH " + TOKENS_CTE + "SELECT token, count(*) AS n FROM readings GROUP BY token"

THRESHOLD_HISTOGRAM_SQL = "WITH " + TOKENS_CTE + """
SELECT reading, count(*) AS n FROM readings WHERE reading <= 89 GROUP BY reading
"""

RANGE_HISTOGRAM_SQL = "WITH " + TOKENS_CTE + """
SELECT reading, count(*) AS n FROM readings WHERE reading BETWEEN 80 AND 89 GROUP BY reading
"""

READING_HISTOGRAMS_SQL = "WITH " + TOKENS_CTE + """
SELECT reading, count(*) AS n, reading <= 89 AS le_89, reading BETWEEN 80 AND 89 AS in_80_89
FROM readings WHERE reading IS NOT NULL GROUP BY reading
"""

HISTOGRAM_LINES_SQL = "WITH " + TOKENS_CTE + """
SELECT CAST(reading AS VARCHAR) || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM readings WHERE reading IS NOT NULL GROUP BY reading
"""

TEXT_STATS_SQL = r"""
SELECT file_id,
       CAST(length(body) - length(replace(body, chr(10), '')) AS BIGINT) AS newlines,
       CAST(len(regexp_extract_all(body, '[^ \t\n\x0B\f\r]+')) AS BIGINT) AS words,
       CAST(strlen(body) AS BIGINT) AS bytes
FROM reading_files WHERE body IS NOT NULL
"""
