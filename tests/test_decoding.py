"""Which record values count as one JSON object, and what their fields become."""

from __future__ import annotations

import pytest

from feedlens.functions.messages import decode_posts

# Record values made up for this test, many of them broken on purpose.
OBJECTS = {
    '{"id":"a"}': ("a", None),
    ' {"id":"a","confidence":0.5} ': ("a", 0.5),
    "{}": (None, None),
    '{"id":"a","confidence":"NaN"}': ("a", None),
    '{"id":"a","confidence":"high"}': ("a", None),
    '{"id":7,"_end":true}': ("7", None),
    '{"id":1.50,"confidence":0.50}': ("1.50", 0.5),
    '{"confidence":1e0,"id" : -1e3 }': ("-1e3", 1.0),
    r'{"text":"\"id\":1.5,","id":"b"}': ("b", None),
}
OTHERS = [
    '{"id":"a"} junk', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', "{'id':'a'}", '{"id":"a","confidence":NaN}',
    '{"id":01.5}', '{"id":1.}', '{"id":"a\tb"}', '{"id":"a"', '[{"id":"a"}]', '{"id":"a"}]', "7", "null", '"text"', "", None,
]


@pytest.mark.parametrize("keep_flag", [True, False])
def test_only_single_objects_decode(spark, keep_flag):
    values = [*OBJECTS, *OTHERS]
    rows = [("t", 0, i, None, v if v is None else v.encode()) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    found = decode_posts(log, keep_flag, ["id", "confidence"]).orderBy("offset").collect()
    assert [(r.id, r.confidence) for r in found] == [*OBJECTS.values(), *[(None, None)] * len(OTHERS)]
    if keep_flag:
        assert [r.is_object for r in found] == [True] * len(OBJECTS) + [False] * len(OTHERS)
