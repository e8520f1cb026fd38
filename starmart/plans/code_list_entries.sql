-- Entries of the code-list description file (DuckDB dialect), over label_lines.
WITH l AS (
  SELECT line_no, line,
         CASE WHEN instr(reverse(line), '*/') = 0 THEN 0
              ELSE length(line) - instr(reverse(line), '*/') END AS o,
         CASE WHEN instr(reverse(line), '/*') = 0 THEN 0
              ELSE length(line) - instr(reverse(line), '/*') END AS c
  FROM label_lines),
m AS (SELECT line_no, line, CASE WHEN o = 0 AND c = 0 THEN NULL ELSE o > c END AS marker FROM l),
s AS (SELECT line_no, line,
             coalesce(last_value(marker IGNORE NULLS) OVER (
               ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS inside
      FROM m),
t AS (SELECT line_no,
             regexp_replace(regexp_replace(
               CASE WHEN inside THEN CASE WHEN instr(line, '*/') > 0
                                          THEN substr(line, instr(line, '*/') + 2) ELSE '' END
                    ELSE line END, '/\*.*?\*/', ' ', 'g'), '/\*.*$', '') AS text
      FROM s),
f AS (SELECT line_no, text,
             regexp_matches(text, '^\s*(''[^'']*''|\d+)\s*=\s*''((?:[^'']|'''')*)''\s*;?\s*$')
               AS is_entry,
             last_value(CASE WHEN regexp_matches(text, '^\s*value\s+(\S+)\s*$')
                             THEN regexp_extract(text, '^\s*value\s+(\S+)\s*$', 1) END
                        IGNORE NULLS) OVER (ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS list_name
      FROM t)
SELECT list_name,
       trim(replace(regexp_extract(
         text, '^\s*(''[^'']*''|\d+)\s*=\s*''((?:[^'']|'''')*)''\s*;?\s*$', 1), '''', ''), ' ')
         AS code,
       trim(replace(regexp_extract(
         text, '^\s*(''[^'']*''|\d+)\s*=\s*''((?:[^'']|'''')*)''\s*;?\s*$', 2), '''''', ''''), ' ')
         AS label,
       CAST(line_no AS BIGINT) AS line_no
FROM f WHERE is_entry AND list_name IS NOT NULL
