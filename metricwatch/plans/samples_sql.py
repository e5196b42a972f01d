"""The results of the sample and rule queries restated as DuckDB SQL.

Each constant is an independent statement of what one query in
``metricwatch.plans.samples`` returns, written against views named after the
tables (``rule_lines``, ``cpu_samples``, ``mem_samples``).  Tests run both and
compare the rows.  Approximate reports (distinct-host and quantile sketches)
have no statement here; their tests check the allowed error instead.
"""

# Rule lines classified: blank, not_json, missing_key, bad_threshold or NULL (valid).
# The bare NaN token is replaced by null before JSON checks and read back as NaN.
RULES_CTE = r"""
WITH rl AS (
  SELECT line_no, line,
         regexp_replace(line, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS s
  FROM rule_lines
), rc AS (
  SELECT line_no, line, s,
    CASE
      WHEN regexp_matches(line, '^\s*$') THEN 'blank'
      WHEN NOT coalesce(json_valid(s), false) THEN 'not_json'
      WHEN json_type(s) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(s, '$.topic'), 'NULL') <> 'VARCHAR'
        OR coalesce(json_type(s, '$.metric'), 'NULL') <> 'VARCHAR' THEN 'missing_key'
      WHEN coalesce(json_type(s, '$.up_threshold'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(s, '$.down_threshold'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'bad_threshold'
    END AS reason
  FROM rl
), rules AS (
  SELECT line_no,
         json_extract_string(s, '$.topic') AS topic,
         json_extract_string(s, '$.metric') AS metric,
         CASE WHEN regexp_matches(line, '"up_threshold"\s*:\s*NaN\s*[,}]') THEN 'NaN'::DOUBLE
              ELSE json_extract(s, '$.up_threshold')::DOUBLE END AS up_threshold,
         CASE WHEN regexp_matches(line, '"down_threshold"\s*:\s*NaN\s*[,}]') THEN 'NaN'::DOUBLE
              ELSE json_extract(s, '$.down_threshold')::DOUBLE END AS down_threshold,
         CAST(json_extract(s, '$.host') AS STRUCT(name VARCHAR, sigma DOUBLE)[]) AS host
  FROM rc WHERE reason IS NULL
)
"""

RULES_SCAN_SQL = RULES_CTE + "SELECT line_no, topic, metric, up_threshold, down_threshold, host FROM rules"

RULES_PROJECT_SQL = RULES_CTE + "SELECT topic, metric, up_threshold, down_threshold FROM rules"

SUBSCRIPTIONS_SQL = RULES_CTE + "SELECT DISTINCT topic, metric FROM rules"

RULES_VALIDATION_SQL = RULES_CTE + """
SELECT line_no, line, reason FROM rc WHERE reason IS NOT NULL AND reason <> 'blank'
"""

HOST_RULES_SQL = RULES_CTE + """
SELECT line_no, topic, metric, up_threshold, down_threshold,
       h.name AS host, h.sigma AS sigma
FROM rules LEFT JOIN LATERAL (SELECT unnest(rules.host) AS h) ON true
"""

# CPU samples read as host.cpu/idle readings with every matching rule.
CPU_ENRICHED_CTE = RULES_CTE + """
, enriched AS (
  SELECT c.time AS raw_time, make_timestamp(c.time * 1000) AS ts, c.host, c.idle AS idle,
         r.up_threshold, r.down_threshold, r.topic, r.metric
  FROM cpu_samples c JOIN rules r ON r.topic = 'host.cpu' AND r.metric = 'idle'
)
"""

DETECT_ANOMALIES_SQL = CPU_ENRICHED_CTE + """
SELECT host, 'up' AS anomaly, 100 - idle AS value, up_threshold, down_threshold,
       (raw_time - raw_time % 1000) AS window_start_time,
       (raw_time - raw_time % 1000) AS window_end_time,
       (raw_time - raw_time % 1000) AS anomaly_time,
       'threshold' AS model, 'usedpercent' AS metric, 'host.cpu' AS topic
FROM enriched
WHERE raw_time IS NOT NULL AND up_threshold IS NOT NULL AND NOT isnan(up_threshold)
  AND (down_threshold IS NULL OR NOT isnan(down_threshold))
  AND 100 - idle >= up_threshold
"""

FORMAT_ALERTS_SQL = DETECT_ANOMALIES_SQL

NORMALIZE_LONG_SQL = """
SELECT make_timestamp(time * 1000) AS time, host, idle AS value, 'idle' AS metric, 'host.cpu' AS topic
FROM cpu_samples
"""

NORMALIZE_PREFIXED_SQL = """
SELECT make_timestamp(time * 1000) AS mem_time, host AS mem_host, free AS mem_free FROM mem_samples
"""

PERCENT_COMPLEMENT_SQL = "SELECT host, time, 100 - idle AS value FROM cpu_samples"

STATIC_THRESHOLD_SQL = """
SELECT host, idle AS value, 'host.cpu' AS topic, 'idle' AS column, 'threshold' AS model,
       90::INTEGER AS threshold
FROM cpu_samples WHERE idle > 90 AND NOT isnan(idle)
"""

CLASSIFY_THRESHOLD_SQL = CPU_ENRICHED_CTE + """
SELECT host, raw_time AS time, 100 - idle AS value, up_threshold, down_threshold,
       CASE WHEN 100 - idle >= up_threshold THEN 'up' ELSE 'not anomaly' END AS anomaly
FROM enriched
"""

POINT_WINDOW_SQL = CPU_ENRICHED_CTE + """
SELECT host, metric, topic, idle AS value, up_threshold, down_threshold,
       ts AS window_start_time, ts AS window_end_time, ts AS anomaly_time
FROM enriched
"""

READINGS_SQL_SQL = CPU_ENRICHED_CTE + """
SELECT metric, topic, ts AS anomaly_time, down_threshold, up_threshold,
       ts AS window_start_time, ts AS window_end_time, host, 100 - idle AS value,
       CASE WHEN 100 - idle >= up_threshold THEN 'up' ELSE 'not anomaly' END AS anomaly
FROM enriched
"""

VALID_ALERTS_SQL = CPU_ENRICHED_CTE + """
SELECT metric, topic, ts AS anomaly_time, down_threshold, up_threshold,
       ts AS window_start_time, ts AS window_end_time, host, 100 - idle AS value, 'up' AS anomaly
FROM enriched
WHERE 100 - idle >= up_threshold AND ts IS NOT NULL
  AND NOT coalesce(isnan(up_threshold), false) AND NOT coalesce(isnan(down_threshold), false)
"""

# All metrics of both sample tables as long readings.
UNION_CTE = """
, readings AS (
  SELECT make_timestamp(time * 1000) AS time, time AS raw_time, host, CAST("idle" AS DOUBLE) AS value,
         'idle' AS metric, 'host.cpu' AS topic FROM cpu_samples
  UNION ALL
  SELECT make_timestamp(time * 1000) AS time, time AS raw_time, host, CAST("user" AS DOUBLE) AS value,
         'user' AS metric, 'host.cpu' AS topic FROM cpu_samples
  UNION ALL
  SELECT make_timestamp(time * 1000) AS time, time AS raw_time, host, CAST("system" AS DOUBLE) AS value,
         'system' AS metric, 'host.cpu' AS topic FROM cpu_samples
  UNION ALL
  SELECT make_timestamp(time * 1000) AS time, time AS raw_time, host, CAST("iowait" AS DOUBLE) AS value,
         'iowait' AS metric, 'host.cpu' AS topic FROM cpu_samples
  UNION ALL
  SELECT make_timestamp(time * 1000), time, host, CAST("free" AS DOUBLE), 'free', 'host-mem' FROM mem_samples
  UNION ALL
  SELECT make_timestamp(time * 1000), time, host, CAST("used_bytes" AS DOUBLE), 'used_bytes', 'host-mem' FROM mem_samples
  UNION ALL
  SELECT make_timestamp(time * 1000), time, host, CAST("cached_bytes" AS DOUBLE), 'cached_bytes', 'host-mem' FROM mem_samples
  UNION ALL
  SELECT make_timestamp(time * 1000), time, host, CAST("swap_free" AS DOUBLE), 'swap_free', 'host-mem' FROM mem_samples
)
"""

UNION_METRICS_SQL = "WITH x AS (SELECT 1)" + UNION_CTE + "SELECT time, host, value, metric, topic FROM readings"

ATTACH_RULES_SQL = RULES_CTE + UNION_CTE + """
SELECT d.time, d.value, d.host, d.metric, d.topic, r.down_threshold, r.up_threshold
FROM readings d JOIN rules r ON d.topic = r.topic AND d.metric = r.metric
"""

CLASSIFY_TWO_SIDED_SQL = RULES_CTE + UNION_CTE + """
SELECT d.time, d.host, d.metric, d.topic, 100 - d.value AS value, r.up_threshold, r.down_threshold,
       CASE WHEN 100 - d.value >= r.up_threshold THEN 'up'
            WHEN 100 - d.value <= r.down_threshold THEN 'down'
            ELSE 'not anomaly' END AS anomaly
FROM readings d JOIN rules r ON d.topic = r.topic AND d.metric = r.metric
"""

RULE_ALERT_COUNTS_SQL = RULES_CTE + UNION_CTE + """
, lab AS (
  SELECT r.line_no,
         CASE WHEN d.raw_time IS NULL OR coalesce(isnan(r.up_threshold), false)
                   OR coalesce(isnan(r.down_threshold), false) THEN NULL
              WHEN 100 - d.value >= r.up_threshold THEN 'up'
              WHEN 100 - d.value <= r.down_threshold THEN 'down' END AS label
  FROM readings d JOIN rules r ON d.topic = r.topic AND d.metric = r.metric
)
SELECT r.line_no, r.topic, r.metric, r.up_threshold, r.down_threshold,
       CAST(coalesce(sum(CASE WHEN l.label = 'up' THEN 1 ELSE 0 END), 0) AS BIGINT) AS up_alerts,
       CAST(coalesce(sum(CASE WHEN l.label = 'down' THEN 1 ELSE 0 END), 0) AS BIGINT) AS down_alerts
FROM rules r LEFT JOIN lab l ON l.line_no = r.line_no
GROUP BY r.line_no, r.topic, r.metric, r.up_threshold, r.down_threshold
"""

TIERED_ALERTS_SQL = "WITH a AS (" + DETECT_ANOMALIES_SQL + """)
SELECT host, anomaly_time, value, max(up_threshold) AS top_threshold,
       count(DISTINCT {'u': up_threshold, 'd': down_threshold}) AS tiers, count(*) AS alerts
FROM a GROUP BY host, anomaly_time, value
"""

ALERT_COUNTS_HOURLY_SQL = "WITH a AS (" + DETECT_ANOMALIES_SQL + """)
SELECT host, make_timestamp((anomaly_time - anomaly_time % 3600000) * 1000) AS hour, up_threshold,
       count(*) AS alerts
FROM a GROUP BY ALL
"""

LOCAL_ALERT_TIME_SQL = "WITH a AS (" + DETECT_ANOMALIES_SQL + """)
SELECT *, make_timestamp(anomaly_time * 1000) + INTERVAL 3 HOUR AS anomaly_local FROM a
"""

ALERT_EPISODES_SQL = "WITH a AS (" + DETECT_ANOMALIES_SQL + """)
, o AS (
  SELECT *, CASE WHEN anomaly_time - lag(anomaly_time) OVER w <= 300000 THEN 0 ELSE 1 END AS brk
  FROM a WHERE host IS NOT NULL
  WINDOW w AS (PARTITION BY host, up_threshold, down_threshold ORDER BY anomaly_time)
), e AS (
  SELECT *, sum(brk) OVER (PARTITION BY host, up_threshold, down_threshold ORDER BY anomaly_time, brk DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM o
)
SELECT host, up_threshold, down_threshold, min(anomaly_time) AS start_time, max(anomaly_time) AS end_time,
       count(*) AS alerts, max(value) AS peak
FROM e GROUP BY host, up_threshold, down_threshold, ep
"""

ALIGN_METRICS_SQL = """
SELECT make_timestamp(c.time * 1000) AS cpu_time, c.host AS cpu_host, c.idle AS cpu_idle, m.free AS mem_free
FROM cpu_samples c JOIN mem_samples m ON c.host = m.host AND c.time = m.time
"""

JOINT_ANOMALY_JOB_SQL = """
WITH pairs AS (
  SELECT make_timestamp(c.time * 1000) AS cpu_time, c.host AS cpu_host, c.idle AS x, m.free AS y
  FROM cpu_samples c JOIN mem_samples m ON c.host = m.host AND c.time = m.time
  WHERE NOT isnan(c.idle) AND NOT isnan(m.free)
), model AS (
  SELECT cpu_host, avg(x) AS mx, avg(y) AS my, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
  FROM pairs GROUP BY cpu_host
), scored AS (
  SELECT *, (x - mx) / sx AS a, (y - my) / sy AS b
  FROM pairs JOIN model USING (cpu_host) WHERE r * r <= 0.999999
)
SELECT cpu_time, cpu_host, x AS cpu_idle, y AS mem_free, r,
       sqrt((a * a - 2 * r * a * b + b * b) / (1 - r * r)) AS distance
FROM scored WHERE distance > 3
"""

READINGS_QUALITY_SQL = """
WITH d AS (
  SELECT host, count(*) AS n FROM cpu_samples
  GROUP BY time, host, idle, "user", system, iowait, received_at
)
SELECT c.host, c.rows, c.null_time, c.null_idle, c.nan_idle, c.out_of_range, c.seconds_time,
       c.rows - d.k AS repeats
FROM (
  SELECT host, count(*) AS rows,
         count(*) FILTER (WHERE time IS NULL) AS null_time,
         count(*) FILTER (WHERE idle IS NULL) AS null_idle,
         count(*) FILTER (WHERE isnan(idle)) AS nan_idle,
         count(*) FILTER (WHERE NOT isnan(idle) AND (idle < 0 OR idle > 100)) AS out_of_range,
         count(*) FILTER (WHERE time < 100000000000) AS seconds_time
  FROM cpu_samples GROUP BY host
) c JOIN (SELECT host, count(*) AS k FROM d GROUP BY host) d ON c.host IS NOT DISTINCT FROM d.host
"""

DEDUP_READINGS_SQL = """
SELECT time, host, idle, "user", system, iowait, received_at::TIMESTAMP AS received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY host, time ORDER BY received_at DESC,
         idle DESC NULLS LAST, "user" DESC NULLS LAST, system DESC NULLS LAST,
         iowait DESC NULLS LAST) AS rn
  FROM cpu_samples WHERE host IS NOT NULL AND time IS NOT NULL
) WHERE rn = 1
"""

LATE_READINGS_SQL = """
WITH t AS (
  SELECT host, time, received_at, epoch_us(received_at) AS us FROM cpu_samples WHERE time IS NOT NULL
), w AS (
  SELECT *, max(time) OVER (ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM t
)
SELECT host, time, received_at::TIMESTAMP AS received_at, wm - 20000 AS watermark_ms,
       wm - 20000 - time AS behind_ms
FROM w WHERE wm IS NOT NULL AND time < wm - 20000
"""

ARRIVAL_DELAY_STATS_SQL = """
SELECT host, count(*) AS rows, avg(epoch_us(received_at) // 1000 - time) AS avg_delay_ms,
       max(epoch_us(received_at) // 1000 - time) AS max_delay_ms,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - time > 20000) AS late_rows
FROM cpu_samples WHERE host IS NOT NULL AND time IS NOT NULL GROUP BY host
"""

HOST_LAST_SEEN_SQL = """
SELECT topic, host, make_timestamp(min(time) * 1000) AS first_time,
       make_timestamp(max(time) * 1000) AS last_time, count(*) AS samples
FROM (SELECT 'host.cpu' AS topic, host, time FROM cpu_samples
      UNION ALL SELECT 'host-mem', host, time FROM mem_samples)
WHERE host IS NOT NULL AND time IS NOT NULL GROUP BY topic, host
"""

SILENT_HOSTS_SQL = """
WITH l AS (
  SELECT host, max(time) FILTER (WHERE time <= 1741219200000) AS last FROM cpu_samples
  WHERE host IS NOT NULL GROUP BY host
)
SELECT host, make_timestamp(last * 1000) AS last_time,
       CAST(floor((1741219200000 - last) / 60000) AS BIGINT) AS silent_minutes
FROM l WHERE last IS NULL OR last < 1741219200000 - 900000
"""

WINDOW_STATS_SQL = """
WITH r AS (
  SELECT *, time - (time % 300000 + 300000) % 300000 AS ws FROM cpu_samples
  WHERE time IS NOT NULL AND idle IS NOT NULL
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       host, count(*) AS n, sum(idle) AS sum, avg(idle) AS avg, stddev_samp(idle) AS stddev,
       min(idle) AS min, max(idle) AS max,
       arg_max(idle, (time, received_at, idle)) AS last
FROM r GROUP BY ws, host
"""

SERIES_BASELINE_SQL = "WITH x AS (SELECT 1)" + UNION_CTE + """
SELECT topic, metric, host, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM readings WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY topic, metric, host
"""

SIGMA_DETECT_SQL = "WITH x AS (SELECT 1)" + UNION_CTE + """
, b AS (
  SELECT topic, metric, host, avg(value) AS mean, stddev_samp(value) AS stddev
  FROM readings WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY topic, metric, host
)
SELECT r.time, r.host, r.topic, r.metric, r.value, b.mean, b.stddev, (r.value - b.mean) / b.stddev AS z,
       CASE WHEN r.value < b.mean - 3 * b.stddev THEN 'up' ELSE 'down' END AS anomaly
FROM readings r JOIN b ON r.topic = b.topic AND r.metric = b.metric AND r.host = b.host
WHERE r.time IS NOT NULL AND r.value IS NOT NULL AND NOT isnan(r.value)
  AND b.stddev IS NOT NULL AND b.stddev <> 0
  AND (r.value < b.mean - 3 * b.stddev OR r.value > b.mean + 3 * b.stddev)
"""

HOST_SIGMA_DETECT_SQL = RULES_CTE + UNION_CTE + """
, b AS (
  SELECT topic, metric, host, avg(value) AS mean, stddev_samp(value) AS stddev
  FROM readings WHERE time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY topic, metric, host
), hr AS (
  SELECT line_no, topic, metric, h.name AS host, h.sigma AS sigma
  FROM rules, LATERAL (SELECT unnest(rules.host) AS h)
  WHERE h.name IS NOT NULL AND h.sigma IS NOT NULL
)
SELECT hr.line_no, r.time, r.host, r.topic, r.metric, r.value, b.mean, b.stddev, hr.sigma,
       CASE WHEN r.value < b.mean - hr.sigma * b.stddev THEN 'up' ELSE 'down' END AS anomaly
FROM readings r
JOIN hr ON r.topic = hr.topic AND r.metric = hr.metric AND r.host = hr.host
JOIN b ON r.topic = b.topic AND r.metric = b.metric AND r.host = b.host
WHERE r.time IS NOT NULL AND r.value IS NOT NULL AND NOT isnan(r.value)
  AND b.stddev IS NOT NULL AND b.stddev <> 0
  AND (r.value < b.mean - hr.sigma * b.stddev OR r.value > b.mean + hr.sigma * b.stddev)
"""

ALERT_RECOVERY_SQL = "WITH ep AS (" + ALERT_EPISODES_SQL + """)
SELECT ep.host, up_threshold, down_threshold, start_time, end_time, min(c.time) AS recovery_time
FROM ep LEFT JOIN cpu_samples c
  ON c.host = ep.host AND c.time - c.time % 1000 > end_time AND NOT isnan(c.idle) AND 100 - c.idle < up_threshold
GROUP BY ALL
"""

RULE_FLAPPING_SQL = "WITH ep AS (" + ALERT_EPISODES_SQL + """)
SELECT host, up_threshold, down_threshold, count(*) AS episodes, sum(alerts) AS alerts,
       count(*) FILTER (WHERE alerts = 1) AS short_episodes, avg(end_time - start_time) AS mean_episode_ms,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM ep GROUP BY host, up_threshold, down_threshold
"""

ALERT_SUPPRESSION_SQL = "WITH a AS (" + DETECT_ANOMALIES_SQL + """)
, o AS (
  SELECT *, CASE WHEN anomaly_time - lag(anomaly_time) OVER w <= 300000 THEN 0 ELSE 1 END AS brk
  FROM a WINDOW w AS (PARTITION BY topic, host, up_threshold, down_threshold ORDER BY anomaly_time)
), e AS (
  SELECT *, sum(brk) OVER (PARTITION BY topic, host, up_threshold, down_threshold
                           ORDER BY anomaly_time, brk DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM o
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, host, up_threshold, down_threshold, ep
                               ORDER BY anomaly_time, value DESC) AS rn,
         count(*) OVER (PARTITION BY topic, host, up_threshold, down_threshold, ep) AS n,
         max(anomaly_time) OVER (PARTITION BY topic, host, up_threshold, down_threshold, ep) AS last_time
  FROM e
)
SELECT host, anomaly, value, up_threshold, down_threshold, window_start_time, window_end_time,
       anomaly_time, model, metric, topic, n - 1 AS suppressed, last_time
FROM r WHERE rn = 1
"""

HOST_RULE_FIT_SQL = RULES_CTE + UNION_CTE + """
, rates AS (
  SELECT r.line_no, r.topic, r.metric, r.up_threshold,
         translate(d.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         count(*) AS readings,
         count(*) FILTER (WHERE 100 - d.value >= r.up_threshold AND NOT isnan(r.up_threshold)
                          AND NOT coalesce(isnan(r.down_threshold), false)) AS alerts
  FROM readings d JOIN rules r ON d.topic = r.topic AND d.metric = r.metric
  WHERE d.raw_time IS NOT NULL AND d.host IS NOT NULL AND d.value IS NOT NULL
  GROUP BY ALL
)
SELECT *, alerts / readings AS alert_rate, median(alerts / readings) OVER (PARTITION BY line_no) AS fleet_rate,
       alerts / readings - median(alerts / readings) OVER (PARTITION BY line_no) AS excess
FROM rates
"""
