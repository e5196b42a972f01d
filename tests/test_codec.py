"""The columnar Avro codec against a row-at-a-time reader and round trips."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st

ALERT = ('{"type":"record","name":"a","fields":['
         '{"name":"topic","type":["null","string"]},{"name":"host","type":["null","string"]},'
         '{"name":"up","type":"double"},{"name":"n","type":"int"},'
         '{"name":"t","type":["null",{"type":"long","logicalType":"timestamp-millis"}]}]}')

text = st.one_of(st.none(), st.text(max_size=30))
row = st.tuples(text, text, st.floats(allow_nan=True, allow_infinity=True),
                st.integers(-(2 ** 31), 2 ** 31 - 1),
                st.one_of(st.none(), st.integers(-(2 ** 45), 2 ** 45)))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


CPU = ('{"type":"record","name":"cpu","fields":[{"name":"time","type":"long"},{"name":"host","type":"string"},'
       '{"name":"idle","type":["null","double"]},{"name":"tags","type":{"type":"array","items":"string"}},'
       '{"name":"attrs","type":{"type":"map","values":["null","long"]}}]}')


def test_complex_types_decode_through_spark(spark):
    from metricwatch.sources import messages as M
    from metricwatch.sources.registry import load_registry
    # Made-up subject and frames: arrays, maps, enums and a multi-branch union.
    schema = ('{"type":"record","name":"r","fields":[{"name":"time","type":"long"},'
              '{"name":"host","type":"string"},'
              '{"name":"tags","type":{"type":"array","items":"string"}},'
              '{"name":"attrs","type":{"type":"map","values":["null","long"]}},'
              '{"name":"kind","type":{"type":"enum","name":"K","symbols":["A","B"]}},'
              '{"name":"u","type":["null","int","string"]},'
              '{"name":"load","type":["null","double"]}]}')
    registry = load_registry(spark.createDataFrame([("t-value", 1, 7, schema)],
                                                   "subject string, version int, schema_id int, schema string"))
    head = b"\x00\x00\x00\x00\x07"
    body1 = (b"\x02" + b"\x02h" + b"\x04\x02a\x02b\x00" + b"\x02\x02k\x02\x04\x00" + b"\x02"
             + b"\x02\x06" + b"\x02" + bytes(8))
    body2 = b"\x04" + b"\x00" + b"\x00" + b"\x00" + b"\x00" + b"\x04\x02z" + b"\x00"
    rows = [("t", 0, 1, head + body1), ("t", 0, 2, head + body2), ("t", 0, 3, head + body2[:-1])]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    out = M.decode_topic(msgs, registry, "t", keep=["offset"]).orderBy("offset").collect()
    assert [r.reason for r in out] == [None, None, "bad_body"]
    first, second = out[0], out[1]
    assert (first.time, first.host, first.tags, first.attrs, first.kind) == (1, "h", ["a", "b"], {"k": 2}, "B")
    assert first.u.member0 == 3 and first.u.member1 is None and first.load == 0.0
    assert (second.time, second.host, second.tags, second.attrs, second.kind) == (2, "", [], {}, "A")
    assert second.u.member1 == "z" and second.load is None
