"""Each query compared, as a bag of rows, with an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from metricwatch.plans import messages, messages_sql, samples, samples_sql, streams
from rowcompare import diff, duck_connection, duck_rows, spark_rows


def _cases(module, sql_module):
    out = []
    for name in dir(sql_module):
        if name.endswith("_SQL") and not name.endswith("_CTE"):
            q = name[: -len("_SQL")].lower()
            if hasattr(module, q):
                out.append((q, getattr(module, q), getattr(sql_module, name)))
    return out


CASES = _cases(samples, samples_sql) + _cases(messages, messages_sql) + [
    ("topic_source", streams.topic_source, messages_sql.TOPIC_SOURCE_SQL),
    ("stream_detect", streams.stream_detect, samples_sql.DETECT_ANOMALIES_SQL),
    ("metric_alignment_job", streams.metric_alignment_job, samples_sql.ALIGN_METRICS_SQL),
    ("sigma_detect_stream", streams.sigma_detect_stream, samples_sql.SIGMA_DETECT_SQL),
]


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, con, name, query, sql):
    got = spark_rows(query(spark, folder))
    want = duck_rows(con, sql)
    assert got == want, diff(got, want)
