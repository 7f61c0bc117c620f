-- Data lines split on every comma into seven positional text fields.
WITH l AS (
  SELECT object_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM landing_lines WHERE line_no <> 1),
s AS (SELECT object_id, line_no, string_split(t, ',') AS p FROM l WHERE t <> '')
SELECT object_id, line_no, CAST(len(p) AS INTEGER) AS n_fields,
       CASE WHEN p[1] IN ('', '\N') THEN NULL ELSE p[1] END AS f1,
       CASE WHEN p[2] IN ('', '\N') THEN NULL ELSE p[2] END AS f2,
       CASE WHEN p[3] IN ('', '\N') THEN NULL ELSE p[3] END AS f3,
       CASE WHEN p[4] IN ('', '\N') THEN NULL ELSE p[4] END AS f4,
       CASE WHEN p[5] IN ('', '\N') THEN NULL ELSE p[5] END AS f5,
       CASE WHEN p[6] IN ('', '\N') THEN NULL ELSE p[6] END AS f6,
       CASE WHEN p[7] IN ('', '\N') THEN NULL ELSE p[7] END AS f7
FROM s
