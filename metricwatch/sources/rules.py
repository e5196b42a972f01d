"""The threshold rule file: one JSON object per line, written by operators.

A usable rule names a ``topic`` and a ``metric`` (JSON strings) and may carry
``up_threshold`` / ``down_threshold`` (JSON numbers in any spelling, the bare
token ``NaN`` or ``null``) plus an optional per-host sigma list ``host``.
Other keys (severity, owner, note, ...) are ignored.  Thresholds are always read
with an explicit double schema, never by type inference, so ``80`` and ``80.0``
give the same rule.

Every line is classified once by :func:`parse_rule_lines`; the public readers
are views of that classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.jsontext import is_single_json_object, json_members, json_type

# Columns of a rule as detection uses it.
RULE_COLUMNS = ["topic", "metric", "up_threshold", "down_threshold"]

# Schema the rule objects are read with.
RULE_SCHEMA = (
    "topic string, metric string, up_threshold double, down_threshold double, "
    "host array<struct<name:string,sigma:double>>"
)

# Reasons a non-blank line is not a usable rule, in the order they are checked.
NOT_JSON = "not_json"
MISSING_KEY = "missing_key"
BAD_THRESHOLD = "bad_threshold"

# Variant type names that count as JSON numbers (or null) for a threshold.
_NUMBER_OR_NULL = r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse_rule_lines(rule_lines: DataFrame) -> DataFrame:
    """Classify every line of the rule file.

    Returns ``line_no, line, reason`` and the typed rule fields.  ``reason`` is
    NULL for a usable rule, ``'blank'`` for an empty or white-space line, else
    the first failing check.  The bare ``NaN`` token is not JSON, so for the
    structure check it is replaced by ``null`` (a replacement inside a string
    literal cannot change the structure); the values themselves are read from
    the original text, where ``NaN`` becomes a double NaN.
    """
    line = F.col("line")
    structural = F.regexp_replace(line, r"([:\[,]\s*)NaN(\s*[,}\]])", "$1null$2")
    members = json_members(structural, RULE_COLUMNS)
    is_object = is_single_json_object(structural)
    types = {name: json_type(members[name]) for name in RULE_COLUMNS}
    key_ok = F.coalesce((types["topic"] == "STRING") & (types["metric"] == "STRING"), F.lit(False))
    thresholds_ok = F.lit(True)
    for name in ("up_threshold", "down_threshold"):
        thresholds_ok &= types[name].isNull() | types[name].rlike(_NUMBER_OR_NULL)

    reason = (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_object, F.lit(NOT_JSON))
        .when(~key_ok, F.lit(MISSING_KEY))
        .when(~thresholds_ok, F.lit(BAD_THRESHOLD))
    )
    parsed = F.from_json(line, RULE_SCHEMA, {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    return rule_lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        line,
        reason.alias("reason"),
        parsed.alias("r"),
    ).select("line_no", "line", "reason", "r.*")


def rules_scan(rule_lines: DataFrame) -> DataFrame:
    """Usable rules, one row per valid line: line_no, topic, metric, thresholds, host list."""
    return (
        parse_rule_lines(rule_lines)
        .filter(F.col("reason").isNull())
        .select("line_no", "topic", "metric", "up_threshold", "down_threshold", "host")
    )


def rules_project(rules: DataFrame) -> DataFrame:
    """The four columns detection uses; repeated rules stay repeated."""
    return rules.select(*RULE_COLUMNS)


def rules_validation(rule_lines: DataFrame) -> DataFrame:
    """Every non-blank line that is not a usable rule, with the first reason it fails."""
    return (
        parse_rule_lines(rule_lines)
        .filter(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
        .select("line_no", "line", "reason")
    )


def subscriptions(rules: DataFrame) -> DataFrame:
    """Distinct (topic, metric) pairs named by the rules; names compare exactly."""
    return rules.select("topic", "metric").distinct()


def host_rules(rules: DataFrame) -> DataFrame:
    """One row per rule and entry of its host list; rules without entries keep one row."""
    return (
        rules.select("line_no", "topic", "metric", "up_threshold", "down_threshold",
                     F.explode_outer("host").alias("h"))
        .select("line_no", "topic", "metric", "up_threshold", "down_threshold",
                F.col("h.name").alias("host"), F.col("h.sigma").cast("double").alias("sigma"))
    )


def read_rule_file(spark, path: str) -> DataFrame:
    """The operators' rule file (JSON Lines text) as ``line_no, line``, numbered from 1.

    Operators write the file by hand, so it is small; it is read once at
    start-up, in file order, and numbered on the driver.
    """
    lines = spark.read.text(path, wholetext=False).collect()
    return spark.createDataFrame([(i, r.value) for i, r in enumerate(lines, start=1)],
                                 "line_no long, line string")
