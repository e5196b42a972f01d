"""Run the live alert job until stopped.

    python -m metricwatch.streaming --rules rules.jsonl --registry schemas.parquet \\
        --out /shared/alerts --checkpoint /shared/checkpoints/alerts \\
        --kafka-option kafka.bootstrap.servers=broker:9092 [--kafka-option k=v ...]

Each topic named by a usable rule is read from the latest offsets (one source
per topic); alerts are framed under the alert subject's latest schema, written
to ``--out`` per micro-batch and sent to ``--alert-topic``.  With
``--messages-folder`` the records are read from Parquet files landing in that
folder instead of Kafka.  With ``--reload-rules`` a changed rule file holds for
all messages that arrive after the change; a topic that no rule named at the
start still needs a restart.  ``--available-now`` processes what is there and stops.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from metricwatch.sources import registry as REG
from metricwatch.sources import rules as RL
from metricwatch.streaming import jobs as J
from metricwatch.streaming import sources as SRC


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="metricwatch.streaming", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--rules", required=True, help="rule file, one JSON object per line")
    p.add_argument("--registry", required=True, help="schema registry export (Parquet)")
    p.add_argument("--out", required=True, help="folder for alerts, messages and rejects")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--alert-topic", default="metric-alerts")
    p.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE")
    p.add_argument("--messages-folder", help="read records from Parquet files in this folder")
    p.add_argument("--starting", default=SRC.LATEST, choices=[SRC.LATEST, SRC.EARLIEST])
    p.add_argument("--two-sided", action="store_true", help="also raise lower-threshold alerts")
    p.add_argument("--reload-rules", action="store_true", help="read the rule file again for every micro-batch")
    p.add_argument("--available-now", action="store_true")
    args = p.parse_args(argv)
    options = dict(o.split("=", 1) for o in args.kafka_option)

    spark = SparkSession.builder.appName("metricwatch-alerts") \
        .config("spark.sql.session.timeZone", "UTC").getOrCreate()
    registry = REG.load_registry(spark.read.parquet(args.registry))
    rules = RL.rules_scan(RL.read_rule_file(spark, args.rules))
    topics = sorted({r.topic for r in RL.subscriptions(rules).collect()
                     if registry.reader_schema(r.topic) is not None})
    if args.messages_folder:
        streams = [SRC.file_stream(spark, args.messages_folder, None, SRC.MESSAGE_SCHEMA)
                   .filter(F.col("topic") == t) for t in topics]
    else:
        streams = [SRC.kafka_topic_source(spark, t, options, starting=args.starting) for t in topics]
    messages = streams[0]
    for s in streams[1:]:
        messages = messages.unionByName(s)
    if args.messages_folder and args.starting == SRC.LATEST:
        J.skip_existing(messages, args.checkpoint)
    query = J.start_alert_job(
        messages, (lambda: RL.rules_scan(RL.read_rule_file(spark, args.rules))) if args.reload_rules else rules,
        registry, args.out, args.checkpoint, alert_topic=args.alert_topic,
        two_sided=args.two_sided, trigger=J.AVAILABLE_NOW if args.available_now else None,
        kafka_options=None if args.messages_folder else options)
    if not args.available_now:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
