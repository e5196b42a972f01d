"""Named queries over the agent sample archives and the rule file.

Each function takes a session and a folder holding the tables
(``rule_lines``, ``cpu_samples``, ``mem_samples``, ...) as Parquet and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.operators import alerts as A
from metricwatch.operators import align as AL
from metricwatch.operators import curves as CU
from metricwatch.operators import detect as D
from metricwatch.operators import incidents as INC
from metricwatch.operators import joint
from metricwatch.operators import quality as Q
from metricwatch.operators import readings as R
from metricwatch.operators import seasonal as SE
from metricwatch.operators import stats as S
from metricwatch.operators import rulecheck
from metricwatch.session import work_folder
from metricwatch.sources import rules as RL
from metricwatch.sources.tables import read_table
from metricwatch.functions.time import epoch_ms_to_timestamp, utc_day


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return RL.rules_scan(read_table(spark, folder, "rule_lines"))


def _cpu(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cpu_samples")


def _mem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mem_samples")


def sample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics of both sample archives as long readings."""
    return R.union_metrics([
        (_cpu(spark, folder), R.CPU_TOPIC, R.CPU_METRICS),
        (_mem(spark, folder), R.MEM_TOPIC, R.MEM_METRICS),
    ])


# --- rules -----------------------------------------------------------------

def rules_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rules of the rule file with typed thresholds and the per-host sigma list."""
    return _rules(spark, folder)


def rules_project(spark: SparkSession, folder: str) -> DataFrame:
    """The four rule columns detection uses (topic, metric, both thresholds)."""
    return RL.rules_project(_rules(spark, folder))


def subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (topic, metric) pairs the rules subscribe to."""
    return RL.subscriptions(_rules(spark, folder))


def rules_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank rule lines that are not usable rules, with the reason."""
    return RL.rules_validation(read_table(spark, folder, "rule_lines"))


def host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rule and entry of its per-host sigma list."""
    return RL.host_rules(_rules(spark, folder))


# --- detection chain on CPU samples -------------------------------------------

def normalize_long(spark: SparkSession, folder: str, topic: str = R.CPU_TOPIC,
                   metric: str = "idle") -> DataFrame:
    """One metric of the CPU samples as long readings with a timestamp event time."""
    return R.normalize_long(_cpu(spark, folder), topic, metric)


def normalize_prefixed(spark: SparkSession, folder: str, prefix: str = "mem",
                       field: str = "free") -> DataFrame:
    """One metric of the memory samples with columns prefixed by a series label."""
    return R.normalize_prefixed(_mem(spark, folder), prefix, field)


def union_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric of both sample archives as one long readings table."""
    return sample_readings(spark, folder)


def percent_complement(spark: SparkSession, folder: str) -> DataFrame:
    """CPU idle turned into used percentage (100 - idle), unclamped."""
    cpu = _cpu(spark, folder)
    return cpu.select("host", "time", R.percent_complement(F.col("idle")).alias("value"))


def static_threshold(spark: SparkSession, folder: str, topic: str = R.CPU_TOPIC,
                     field: str = "idle", threshold: int = 90,
                     model: str = D.DEFAULT_MODEL) -> DataFrame:
    """Samples whose raw metric is strictly above a fixed integer threshold."""
    return D.static_threshold(_cpu(spark, folder), topic, field, threshold, model=model)


def attach_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Long readings joined with every rule of their topic and metric."""
    enriched = D.attach_rules(sample_readings(spark, folder), RL.rules_project(_rules(spark, folder)))
    return enriched.select("time", "value", "host", "metric", "topic", "down_threshold", "up_threshold")


def _cpu_enriched(spark: SparkSession, folder: str, metric: str = "idle") -> DataFrame:
    """CPU samples of one metric as long readings, keeping the raw epoch time, with rules attached."""
    cpu = _cpu(spark, folder)
    readings = cpu.select(
        F.col("time").alias("raw_time"),
        epoch_ms_to_timestamp("time").alias("time"),
        "host",
        F.col(metric).cast("double").alias("value"),
        F.lit(metric).alias("metric"),
        F.lit(R.CPU_TOPIC).alias("topic"),
    )
    return D.attach_rules(readings, _rules(spark, folder))


def classify_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """CPU idle readings with rules, labelled 'up' when usage reaches the upper threshold."""
    labelled = D.classify(_cpu_enriched(spark, folder))
    return labelled.select("host", F.col("raw_time").alias("time"), "value",
                           "up_threshold", "down_threshold", "anomaly")


def classify_two_sided(spark: SparkSession, folder: str) -> DataFrame:
    """All readings with rules, labelled 'up', 'down' or 'not anomaly'."""
    enriched = D.attach_rules(sample_readings(spark, folder), _rules(spark, folder))
    labelled = D.classify(enriched, two_sided=True)
    return labelled.select("time", "host", "metric", "topic", "value",
                           "up_threshold", "down_threshold", "anomaly")


def point_window(spark: SparkSession, folder: str) -> DataFrame:
    """CPU readings with rules and a zero-length window at their event time."""
    w = D.point_window(_cpu_enriched(spark, folder))
    return w.select("host", "metric", "topic", "value", "up_threshold", "down_threshold",
                    *D.WINDOW_COLUMNS)


def readings_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Complement, point window and label of the rule-enriched CPU readings, through Spark SQL."""
    enriched = _cpu_enriched(spark, folder).drop("raw_time")
    return D.readings_sql(spark, enriched)


def valid_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled CPU readings that can be published (label set, no NaN threshold, times set)."""
    return D.valid_alerts(readings_sql(spark, folder))


def format_alerts(spark: SparkSession, folder: str, model: str = D.DEFAULT_MODEL,
                  metric_label: str | None = D.DEFAULT_METRIC_LABEL) -> DataFrame:
    """Valid CPU alerts in the eleven-field published layout."""
    return D.format_alerts(valid_alerts(spark, folder), model=model, metric_label=metric_label)


def detect_anomalies(spark: SparkSession, folder: str, topic: str = R.CPU_TOPIC,
                     metric: str = "idle", model: str = D.DEFAULT_MODEL,
                     metric_label: str | None = D.DEFAULT_METRIC_LABEL) -> DataFrame:
    """Flagship: CPU usage alerts, one per sample and matching rule, in the published layout."""
    readings = R.normalize_long(_cpu(spark, folder), topic, metric)
    return D.detect_anomalies(readings, _rules(spark, folder), model=model, metric_label=metric_label)


def tiered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alerting reading naming the highest threshold tier it reached."""
    return A.tiered_alerts(detect_anomalies(spark, folder))


def local_alert_time(spark: SparkSession, folder: str, zone: str = A.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """CPU alerts plus the alert time as wall-clock time in a display zone."""
    return A.local_alert_time(detect_anomalies(spark, folder), zone)


def alerts_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """CPU alerts rendered as JSON objects with null fields kept."""
    return A.alerts_to_json(detect_anomalies(spark, folder))


def alert_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """CPU alerts per host, UTC hour and upper threshold."""
    return A.alert_counts_hourly(detect_anomalies(spark, folder))


def alert_episodes(spark: SparkSession, folder: str, gap_ms: int = A.DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """CPU alerts of each host and rule merged into episodes separated by quiet gaps."""
    return A.alert_episodes(detect_anomalies(spark, folder), gap_ms)


def alert_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """For each CPU alert episode, the first later sample that no longer breaches the rule."""
    return A.alert_recovery(alert_episodes(spark, folder), _cpu(spark, folder))


def alert_suppression(spark: SparkSession, folder: str,
                      quiet_ms: int = A.DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """CPU alerts with repeats inside a quiet period suppressed: the first of each burst and its count."""
    return A.alert_suppression(detect_anomalies(spark, folder), quiet_ms)


def rule_flapping(spark: SparkSession, folder: str, gap_ms: int = A.DEFAULT_EPISODE_GAP_MS) -> DataFrame:
    """Per host and CPU rule, how many alert episodes start and stop and how short they are."""
    return A.rule_flapping(alert_episodes(spark, folder, gap_ms))


def rule_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Upper and lower alerts each valid rule alone would raise over the sample history."""
    return rulecheck.rule_alert_counts(sample_readings(spark, folder), _rules(spark, folder))


def host_rule_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's alert rate under a rule against the fleet's median, to find hosts the rule does not fit."""
    return rulecheck.host_rule_fit(sample_readings(spark, folder), _rules(spark, folder))


# --- alignment -------------------------------------------------------------------

def align_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """CPU idle and memory free paired on host and exact event time."""
    from metricwatch.operators.align import align_metrics as _align
    left = R.normalize_prefixed(_cpu(spark, folder), "cpu", "idle", watermark=None)
    right = R.normalize_prefixed(_mem(spark, folder), "mem", "free", watermark=None)
    return _align(left, right, "cpu", "idle", "mem", "free")


def joint_anomaly_job(spark: SparkSession, folder: str, k: float = joint.DEFAULT_DISTANCE) -> DataFrame:
    """Moments at which a host's CPU and memory load are an unusual combination for that host.

    The aligned pairs are written once, then read for the per-host model, which is
    written too, and for the flagged pairs.
    """
    out = work_folder(spark, "joint-anomalies")
    align_metrics(spark, folder).dropna(subset=["cpu_idle", "mem_free"]).where(
        ~F.isnan("cpu_idle") & ~F.isnan("mem_free")).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    joint.joint_model(pairs).write.parquet(f"{out}/model")
    joint.joint_anomalies(pairs, spark.read.parquet(f"{out}/model"), k).write.parquet(f"{out}/anomalies")
    return spark.read.parquet(f"{out}/anomalies")


# --- data quality ------------------------------------------------------------------

def readings_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, the CPU sample defects that change alert results."""
    return Q.readings_quality(_cpu(spark, folder))


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One CPU sample per host and event time, the one received last."""
    return Q.dedup_readings(_cpu(spark, folder))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """CPU samples that arrived behind a 20-second event-time watermark."""
    return Q.late_readings(_cpu(spark, folder))


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, delay from event time to arrival and samples later than 20 seconds."""
    return Q.arrival_delay_stats(_cpu(spark, folder))


def host_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and host, first and last event time and number of samples."""
    return Q.host_last_seen([(_cpu(spark, folder), R.CPU_TOPIC), (_mem(spark, folder), R.MEM_TOPIC)])


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour, samples that arrived against those the agents' sampling grids promise."""
    return Q.metric_coverage([(_cpu(spark, folder), R.CPU_TOPIC), (_mem(spark, folder), R.MEM_TOPIC)])


SILENT_AS_OF = datetime(2025, 3, 6, tzinfo=timezone.utc)


def silent_hosts(spark: SparkSession, folder: str, as_of: datetime = SILENT_AS_OF,
                 silence_minutes: int = 15) -> DataFrame:
    """Hosts whose CPU samples stopped more than ``silence_minutes`` before ``as_of``."""
    as_of_ms = int(as_of.timestamp() * 1000)
    return Q.silent_hosts(_cpu(spark, folder), as_of_ms, silence_minutes * 60_000)


# --- statistics ------------------------------------------------------------------------

def window_stats(spark: SparkSession, folder: str, length: str = S.DEFAULT_WINDOW) -> DataFrame:
    """Per host, CPU idle statistics in tumbling event-time windows."""
    return S.window_stats(_cpu(spark, folder), "idle", length=length)


def series_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Historical mean and deviation of every (topic, metric, host) series."""
    return S.series_baseline(sample_readings(spark, folder))


def _written_baseline(spark: SparkSession, readings: DataFrame) -> DataFrame:
    path = f"{work_folder(spark, 'baseline')}/series"
    S.series_baseline(readings).write.parquet(path)
    return spark.read.parquet(path)


def sigma_detect(spark: SparkSession, folder: str, k: float = S.DEFAULT_SIGMA) -> DataFrame:
    """Readings more than ``k`` deviations from their series mean."""
    readings = sample_readings(spark, folder)
    return S.sigma_detect(readings, _written_baseline(spark, readings), k)


def host_sigma_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Sigma detection with the per-host sigma listed in the rules."""
    rules = RL.host_rules(_rules(spark, folder))
    named = bounded_broadcast(rules.where("host is not null and sigma is not null").select(*S.SERIES).distinct())
    readings = sample_readings(spark, folder).join(named, S.SERIES, "left_semi")
    return S.host_sigma_detect(readings, _written_baseline(spark, readings), rules)


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting hosts per topic and UTC hour."""
    return S.approx_distinct_hosts([(_cpu(spark, folder), R.CPU_TOPIC),
                                    (_mem(spark, folder), R.MEM_TOPIC)])


def approx_used_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, approximate median, 95th and 99th percentile of CPU usage."""
    return S.approx_used_quantiles(_cpu(spark, folder))


def suggested_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Upper and lower thresholds per topic and metric from the 99th and 1st percentiles of usage."""
    return S.suggested_thresholds(sample_readings(spark, folder))


# --- incidents, levels and usual ranges ----------------------------------------

def asof_align_metrics(spark: SparkSession, folder: str, tolerance_ms: int = AL.DEFAULT_TOLERANCE_MS) -> DataFrame:
    """Each CPU sample with the host's last known free memory."""
    return AL.asof_pairs(_cpu(spark, folder), _mem(spark, folder), tolerance_ms)


def incident_groups(spark: SparkSession, folder: str, apart_ms: int = INC.DEFAULT_APART_MS) -> DataFrame:
    """CPU alert episodes grouped into incidents of neighbouring hosts that start together."""
    return INC.incident_groups(alert_episodes(spark, folder), apart_ms)


def seasonal_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The usual range of every series for each hour of the week, from samples added day by day."""
    store = work_folder(spark, "seasonal-baseline")
    tables = [(_cpu(spark, folder), R.CPU_TOPIC, R.CPU_METRICS), (_mem(spark, folder), R.MEM_TOPIC, R.MEM_METRICS)]
    day = utc_day(F.col("received_at"))
    days = sorted({r.day for samples, *_ in tables for r in samples.select(day.alias("day")).distinct().collect()})
    for lot in days:
        SE.add_lot(R.union_metrics([(t.where(day == F.lit(lot)), *rest) for t, *rest in tables]), store, lot.isoformat())
    return SE.seasonal_baseline(spark, store)


def alert_budget_curve(spark: SparkSession, folder: str, budget: int = CU.DEFAULT_BUDGET) -> DataFrame:
    """Alerts and hosts of each subscribed series at every upper threshold, and the lowest one within an alert budget."""
    return CU.alert_budget_curve(sample_readings(spark, folder), RL.subscriptions(_rules(spark, folder)), budget)


def chart_points(spark: SparkSession, folder: str, start: str = "2025-03-03", end: str = "2025-03-06",
                 buckets: int = CU.DEFAULT_BUCKETS) -> DataFrame:
    """Each host's CPU samples between two UTC dates, thinned out for a line chart with every spike and dip."""
    first, last = (int(datetime.fromisoformat(d).replace(tzinfo=timezone.utc).timestamp() * 1000) for d in (start, end))
    return CU.chart_points(_cpu(spark, folder), first, last, buckets)
