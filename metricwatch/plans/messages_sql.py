"""The results of the message and registry queries restated as DuckDB SQL.

Only queries whose result needs no Avro body decoding are stated here; the
decoding queries are checked against a row-by-row decoder in the tests.
Views are named after the tables (``schema_versions``, ``metric_messages``,
``rule_lines``).
"""

# Frame header fields of every message with a non-null value of at least 5 bytes.
FRAMES_CTE = r"""
WITH frames AS (
  SELECT topic, substr(hex(value), 1, 2) = '00' AS magic,
         CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
              THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
              ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS schema_id
  FROM metric_messages WHERE value IS NOT NULL AND octet_length(value) >= 5
)
"""

LATEST_SCHEMA_SQL = """
SELECT subject, version, schema_id, schema FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_versions
) WHERE rn = 1
"""

SCHEMA_VERSION_USAGE_SQL = FRAMES_CTE + """
, latest AS (SELECT subject, max(version) AS v FROM schema_versions GROUP BY subject)
SELECT f.topic, CAST(f.schema_id AS INTEGER) AS schema_id, count(*) AS rows, s.subject, s.version,
       CASE WHEN s.subject IS NULL THEN NULL ELSE s.version = l.v END AS is_latest
FROM frames f
LEFT JOIN schema_versions s ON s.schema_id = f.schema_id
LEFT JOIN latest l ON l.subject = s.subject
WHERE f.magic
GROUP BY f.topic, f.schema_id, s.subject, s.version, l.v
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp")::TIMESTAMP AS first_timestamp, max("timestamp")::TIMESTAMP AS last_timestamp
FROM metric_messages GROUP BY topic, "partition"
"""

REREAD_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM metric_messages GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

DUPLICATE_RECORDS_SQL = """
SELECT topic, value, count(DISTINCT ("partition", "offset")) AS records, count(*) AS rows,
       min("offset") AS first_offset
FROM metric_messages WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(DISTINCT ("partition", "offset")) >= 2
"""

TOPIC_SOURCE_SQL = """
SELECT topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", timestamp_type, key, value
FROM metric_messages WHERE topic = 'host.cpu'
"""

# Valid rules that can never alert: no subject for the topic, or the metric is no numeric
# field of the subject's latest schema (JSON-text subjects measure latency_ms only).
RULE_REPORT_SQL = r"""
WITH rl AS (
  SELECT line_no, line,
         regexp_replace(line, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS s
  FROM rule_lines
), rules AS (
  SELECT line_no, json_extract_string(s, '$.topic') AS topic, json_extract_string(s, '$.metric') AS metric
  FROM rl
  WHERE NOT regexp_matches(line, '^\s*$') AND coalesce(json_valid(s), false) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.topic') = 'VARCHAR' AND json_type(s, '$.metric') = 'VARCHAR'
    AND coalesce(json_type(s, '$.up_threshold'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(s, '$.down_threshold'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
), latest AS (
  SELECT regexp_replace(subject, '-value$', '') AS topic, schema FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_versions
  ) WHERE rn = 1 AND subject LIKE '%-value'
), fields AS (
  SELECT topic, f.name AS metric, f.type AS type
  FROM latest, LATERAL (SELECT unnest(from_json(json_extract(schema, '$.fields'),
                                                 '[{"name":"VARCHAR","type":"JSON"}]')) AS f)
  WHERE schema <> '"string"'
), numeric AS (
  SELECT topic, metric FROM fields
  WHERE metric NOT IN ('time', 'host', 'device', 'iface', 'status', 'detail')
    AND (CAST(type AS VARCHAR) IN ('"int"', '"long"', '"float"', '"double"')
         OR (json_type(type) = 'ARRAY' AND list_has_any(
               CAST(json_extract_string(type, '$[*]') AS VARCHAR[]), ['int', 'long', 'float', 'double'])))
  UNION ALL
  SELECT topic, 'latency_ms' FROM latest WHERE schema = '"string"'
)
SELECT r.line_no, r.topic, r.metric,
       CASE WHEN r.topic NOT IN (SELECT topic FROM latest) THEN 'no_subject' ELSE 'no_field' END AS problem
FROM rules r
WHERE r.topic NOT IN (SELECT topic FROM latest)
   OR NOT EXISTS (SELECT 1 FROM numeric n WHERE n.topic = r.topic AND n.metric = r.metric)
"""

# Per subscription: subject, its latest version and id, whether the metric is a field of the
# latest schema (JSON-text subjects carry time, host, latency_ms, status, detail) and row count.
SOURCE_FANOUT_SQL = r"""
WITH rl AS (
  SELECT line_no, line,
         regexp_replace(line, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS s
  FROM rule_lines
), subs AS (
  SELECT DISTINCT json_extract_string(s, '$.topic') AS topic, json_extract_string(s, '$.metric') AS metric
  FROM rl
  WHERE NOT regexp_matches(line, '^\s*$') AND coalesce(json_valid(s), false) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.topic') = 'VARCHAR' AND json_type(s, '$.metric') = 'VARCHAR'
    AND coalesce(json_type(s, '$.up_threshold'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(s, '$.down_threshold'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
), latest AS (
  SELECT subject, version, schema_id, schema FROM (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_versions
  ) WHERE rn = 1
), fields AS (
  SELECT subject, f.name AS field
  FROM latest, LATERAL (SELECT unnest(from_json(json_extract(schema, '$.fields'), '[{"name":"VARCHAR"}]')) AS f)
  WHERE schema <> '"string"'
  UNION ALL
  SELECT subject, unnest(['time', 'host', 'latency_ms', 'status', 'detail']) FROM latest WHERE schema = '"string"'
), counts AS (
  SELECT topic, count(*) AS n FROM metric_messages GROUP BY topic
)
SELECT s.topic, s.metric, s.topic || '-value' AS subject, l.version, l.schema_id,
       CASE WHEN l.subject IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM fields f WHERE f.subject = l.subject AND f.field = s.metric) END AS has_field,
       coalesce(c.n, 0) AS topic_rows
FROM subs s
LEFT JOIN latest l ON l.subject = s.topic || '-value'
LEFT JOIN counts c ON c.topic = s.topic
"""
