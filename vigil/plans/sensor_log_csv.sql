-- Publisher sensor lines split on ',' then '-' and ':', pieces stripped of Unicode
-- white space; lines missing a piece are left out.
WITH l AS (
  SELECT string_split(line, ',') AS c FROM log_entries WHERE labels['app'] = 'publisher'
), p AS (
  SELECT c, string_split(c[2], '-') AS d FROM l WHERE len(c) >= 4
), q AS (
  SELECT c, d, string_split(d[3], ':') AS m, string_split(c[3], ':') AS s, string_split(c[4], ':') AS st
  FROM p WHERE len(d) >= 3
), r AS (
  SELECT c[1] AS timestamp,
         regexp_replace(d[2], '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS level,
         regexp_replace(m[2], '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS message,
         regexp_replace(s[2], '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS sensor0,
         regexp_replace(st[2], '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS status
  FROM q WHERE len(m) >= 2 AND len(s) >= 2 AND len(st) >= 2
)
SELECT timestamp, level, message, left(sensor0, greatest(length(sensor0) - 2, 0)) AS sensor, status FROM r
