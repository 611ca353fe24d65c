import json

import pytest
from pyspark.sql import functions as F

from eventide.functions.wire import decode_wire, encode_wire
from tests.helpers import strict_event

BASE = '{"customerId":"c1","id":"1","eventType":"BUY","staffId":"s1"}'

# Made-up bodies for the test, covering every way a body can be malformed.
CASES = [
    (BASE, True),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":"s1","channel":"web"}', True),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":""}', True),
    ('{"customerId":"c1","id":"1","eventType":"BUY"}', False),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":null}', False),
    ('{"customerId":"c1","id":1,"eventType":"BUY","staffId":"s1"}', False),
    ('{"customerid":"c1","id":"1","eventType":"BUY","staffId":"s1"}', False),
    ('{"customerId":"c1","id":"1","eventTy', False),
    ("[" + BASE + "]", False),
    ('{"customerId":"c1","id":"1","id":"2","eventType":"BUY","staffId":"s1"}', False),
    (BASE + ' {"id":"x"}', False),
    (BASE + "]", False),
    (BASE + "}", False),
    (BASE + ', "more": 1', False),
    (BASE + ",", False),
    ("  " + BASE + " \n", True),
    ("\t\r\n" + BASE, True),
    ("{'customerId':'c1','id':'1','eventType':'BUY','staffId':'s1'}", False),
    ("customerId=c1&id=1&eventType=BUY&staffId=s1", False),
    ("", False),
    ("   ", False),
    (None, False),
    ("null", False),
    ('"text"', False),
    ('{"customerId":"c1","id":"1","eventType":{"code":"BUY"},"staffId":"s1"}', False),
    ('{"customerId":"c1","id":"1","eventType":["BUY"],"staffId":"s1"}', False),
    ('{"customerId":"c1","id":"1","eventType":true,"staffId":"s1"}', False),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":"s1","x":NaN}', False),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":"s1","x":{"a":1,"a":2}}', False),
    ('{"customerId":"c\\u00e9\\n","id":"1","eventType":"\\uff22UY","staffId":"s1"}', True),
    ('{"customerId":"c1","id":"1","eventType":"BUY\\u200b","staffId":"s1"}', True),
    ('{"customerId":"c1","id":"1","eventType":" VIEW","staffId":"s1"}', True),
    ('{"customerId":"c1","id":"1","eventType":"BUY","staffId":"s1"} junk', False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "seq long, payload string")
    return {r.seq: r for r in decode_wire(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_validity_matches_strict_reading(decoded, i):
    payload, expected = CASES[i]
    row = decoded[i]
    assert row.valid is expected
    want = strict_event(payload)
    assert (want is not None) is expected
    got = (row.customer_id, row.id, row.event_type, row.staff_id) if row.valid else None
    assert got == want


def test_invalid_rows_have_null_fields(decoded):
    for i, (_, ok) in enumerate(CASES):
        if not ok:
            assert decoded[i].customer_id is None and decoded[i].event_type is None


def test_encode_round_trip_and_nulls(spark):
    # Made-up values with quotes, escapes and non-ASCII text.
    rows = [("c\"1\\", "1", "ＢＵＹ​", ""), ("anonymous", "10", None, None), ("x\ny", "é", "buy", "s")]
    df = spark.createDataFrame(rows, "customer_id string, id string, event_type string, staff_id string")
    out = df.select(encode_wire().alias("payload")).collect()
    for (cid, i, et, st), r in zip(rows, out):
        obj = json.loads(r.payload)
        assert obj == {"customerId": cid, "id": i, "eventType": et, "staffId": st}
    back = decode_wire(spark.createDataFrame([(r.payload,) for r in out[:1]] + [(out[2].payload,)], "payload string"))
    got = [(r.customer_id, r.id, r.event_type, r.staff_id) for r in back.collect()]
    assert got == [rows[0], rows[2]]


def test_decode_is_two_parses_not_python(spark):
    df = decode_wire(spark.createDataFrame([(BASE,)], "payload string"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ignored_members_may_be_long_or_deep(spark):
    """Made-up bodies whose extra member is unusually large."""
    extras = [F.concat(F.repeat(F.lit("["), 1200), F.repeat(F.lit("]"), 1200)), F.repeat(F.lit("1"), 1500),
              F.concat(F.lit('"'), F.repeat(F.lit("x"), F.lit(20_100_000)), F.lit('"'))]
    start = '{"customerId":"c","id":"i","eventType":"t","staffId":"s","more":'
    for extra in extras:
        body = F.concat(F.lit(start), F.when(F.col("id") >= 0, extra), F.lit("}"))
        assert decode_wire(spark.range(1).select(body.alias("payload"))).select("valid").first().valid
