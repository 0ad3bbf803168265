import math
import random

import pytest
from pyspark.sql import functions as F
from sparkrec.functions.ranking import average_precision
from sparkrec.operators.metrics import average_precision_long

COUNTS = [0, 1, 2, 3, 8, None, -1, 9667]
EXPECTED = {
    "drop1": [0, 0, 2, 3, 8, None, -1, 9667],
    "drop2": [0, 0, 0, 3, 8, None, 0, 9667],
    "drop3": [0, 0, 0, 0, 8, None, 0, 9667],
    "log2": [None, 0.0, 1.0, 1.584963, 3.0, None, None, math.log2(9667)],
    "log2_int": [None, 0, 1, 1, 3, None, None, 13],
}


AP_CASES = [
    ([1, 2, 3], [1, 3], 0.833333),
    ([1, 2], [1, 2, 3, 4], 0.5),
    ([1, 2], [1, 1], 1.0),
    ([1], [], 0.0),
    ([], [1], 0.0),
    (None, [1], 0.0),
]


def test_average_precision_expression(spark):
    df = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(AP_CASES)],
                               "i int, p array<int>, t array<int>")
    got = [r["ap"] for r in df.select("i", average_precision(F.col("p"), F.col("t")).alias("ap")).orderBy("i").collect()]
    assert got == pytest.approx([ap for _, _, ap in AP_CASES], abs=1e-6)


def test_long_form_average_precision_matches_expression(spark):
    ranked, relevant, users = [], [], []
    for u, (p, t, ap) in enumerate(AP_CASES):
        ranked += [(u, pos + 1, x) for pos, x in enumerate(p or [])]
        relevant += [(u, x) for x in set(t)]
        if t:
            users.append((u, ap))
    r = spark.createDataFrame(ranked, "user_id int, pos int, track_id int")
    t = spark.createDataFrame(relevant, "user_id int, track_id int")
    got = {row["user_id"]: row["ap"] for row in average_precision_long(r, t).collect()}
    assert set(got) == {u for u, _ in users}
    for u, ap in users:
        assert got[u] == pytest.approx(ap, abs=1e-6)


def python_ap(predicted, relevant):
    truth = set(relevant)
    if not truth:
        return 0.0
    hits, total = 0, 0.0
    for pos, x in enumerate(predicted, start=1):
        if x in truth:
            hits += 1
            total += hits / pos
    return total / len(truth)


def test_average_precision_on_random_cases(spark):
    rng = random.Random(11)
    cases = []
    for i in range(400):
        predicted = rng.sample(range(60), rng.randint(0, 30))
        relevant = [rng.randrange(60) for _ in range(rng.randint(0, 12))]
        cases.append((i, predicted, relevant))
    df = spark.createDataFrame(cases, "i int, p array<int>, t array<int>")
    expr = {r["i"]: r["ap"] for r in df.select("i", average_precision(F.col("p"), F.col("t")).alias("ap")).collect()}
    ranked = spark.createDataFrame([(i, pos + 1, x) for i, p, _ in cases for pos, x in enumerate(p)],
                                   "user_id int, pos int, track_id int")
    relevant = spark.createDataFrame(sorted({(i, x) for i, _, t in cases for x in t}), "user_id int, track_id int")
    long_form = {r["user_id"]: r["ap"] for r in average_precision_long(ranked, relevant).collect()}
    for i, p, t in cases:
        want = python_ap(p, t)
        assert expr[i] == pytest.approx(want, abs=1e-12)
        if t:
            assert long_form[i] == pytest.approx(want, abs=1e-12)
