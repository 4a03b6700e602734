"""Custom operators checked against brute-force answers on small built inputs.

Inputs include NULL keys, NULL order values, exact repeated rows and one hot
group holding most rows, spread over many partitions.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.operators import first_last_by, keep_latest, number_rows, running_max_before

SCHEMA = T.StructType(
    [
        T.StructField("g", T.LongType()),
        T.StructField("t", T.LongType()),
        T.StructField("s", T.StringType()),
    ]
)


def _brute_sequence(rows):
    def key(r):
        return (r[1] is None, r[1] if r[1] is not None else 0, r[2] is None, r[2] or "")

    out = []
    for g in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == g], key=key)
        out += [(r[0], r[1], r[2], i + 1) for i, r in enumerate(mine)]
    return sorted(out, key=lambda x: (x[0] is None, x[0] or 0, x[3]))


def _spark_sequence(spark, rows, partitions):
    df = spark.createDataFrame(rows, SCHEMA)
    numbered = number_rows(
        df, ["g"], [F.col("t").asc_nulls_last(), F.col("s").asc_nulls_last()], "seq", num_partitions=partitions
    )
    got = [(r.g, r.t, r.s, r.seq) for r in numbered.collect()]
    return sorted(got, key=lambda x: (x[0] is None, x[0] or 0, x[3]))


def test_sequence_with_hot_group_over_many_partitions(spark):
    rng = random.Random(3)
    rows = [(1, rng.randint(0, 50), rng.choice("abc")) for _ in range(3000)]  # one hot group
    rows += [(rng.choice([2, 3, None]), rng.choice([None, rng.randint(0, 9)]), rng.choice(["x", None])) for _ in range(400)]
    rows += rows[:50]  # exact repeats
    got = _spark_sequence(spark, rows, 16)
    want = _brute_sequence(rows)
    # Equal rows are interchangeable, so compare (group, seq) -> sort key.
    assert [(g, seq, t, s) for g, t, s, seq in got] == [(g, seq, t, s) for g, t, s, seq in want]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.one_of(st.none(), st.integers(0, 5)),
            st.sampled_from(["a", "b", None]),
        ),
        min_size=1,
        max_size=60,
    ),
    partitions=st.integers(1, 7),
)
def test_sequence_matches_brute_force(spark, rows, partitions):
    got = _spark_sequence(spark, rows, partitions)
    want = _brute_sequence(rows)
    assert [(g, seq, t, s) for g, t, s, seq in got] == [(g, seq, t, s) for g, t, s, seq in want]


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    values = [rng.choice([None, rng.randint(0, 1000)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "position long, v long")
    got = {r.position: r.hw for r in running_max_before(df, "position", "v", "hw", block_rows=37).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_keep_latest_prefers_greatest_order_then_nulls(spark):
    rows = [
        (1, 5, 3),
        (1, 5, None),  # tie on the first key: NULL score wins (NULL first, descending)
        (1, 4, 9),
        (2, None, 1),
        (2, 1, 0),  # a known time beats a NULL time
        (None, 1, 1),
        (None, 2, 2),  # NULL keys form one group
        (3, 7, 7),
        (3, 7, 7),  # exact copies collapse
    ]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    order = [
        F.col("t").isNotNull().alias("t_known"), F.col("t").alias("t"),
        F.col("v").isNull().alias("v_null"), F.col("v").alias("v"),
    ]
    got = sorted(keep_latest(df, ["k"], order).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, 5, None), (2, 1, 0), (3, 7, 7), (None, 2, 2)]


def test_first_last_by_puts_null_times_last(spark):
    rows = [
        (1, 10, "s1", "search"),
        (1, 20, "s2", "email"),
        (1, None, "s3", "social"),
        (2, 5, "s9", None),
        (2, 5, "s9", "video"),  # same time and session: channel NULL sorts last
    ]
    df = spark.createDataFrame(rows, "u long, ts long, sid string, ch string")
    order = [F.col("ts").isNull().alias("tn"), F.col("ts").alias("ts"), F.col("sid").alias("sid")]
    got = {r.u: (r.first, r.last) for r in first_last_by(df, ["u"], order, "ch", "first", "last").collect()}
    assert got == {1: ("search", "social"), 2: ("video", None)}


def test_sequence_spreads_a_group_holding_a_third_of_rows(spark):
    rng = random.Random(9)
    hot = [(1, rng.randint(0, 10_000), "h") for _ in range(10_000)]
    rest = [(rng.randint(2, 5_000), rng.randint(0, 10_000), "r") for _ in range(20_000)]
    df = spark.createDataFrame(hot + rest, SCHEMA)
    numbered = number_rows(df, ["g"], [F.col("t").asc_nulls_last(), F.col("s").asc_nulls_last()], "seq",
                           num_partitions=16)
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    # The hot group (a third of all rows) is cut across partitions: none holds it whole.
    assert max(sizes) < 0.2 * sum(sizes)
    hot_seq = sorted(r.seq for r in numbered.where(F.col("g") == 1).select("seq").collect())
    assert hot_seq == list(range(1, 10_001))


def test_sequence_of_nothing_is_empty(spark, sf_dir):
    from clickledger.plans import sessions

    empty = spark.createDataFrame([], SCHEMA)
    assert number_rows(empty, ["g"], [F.col("t").asc_nulls_last()], "seq", num_partitions=4).count() == 0
    assert sessions.user_session_sequence(spark, sf_dir, userids=(-1,)).count() == 0
    assert sessions.user_session_endpoints(spark, sf_dir, userids=(-1,)).count() == 0


def test_sequence_with_duplicates_and_more_partitions_than_keys(spark):
    rows = [(1, 5, "same")] * 1000 + [(1, t, "x") for t in range(500)] + [(None, 1, None)] * 3
    got = _spark_sequence(spark, rows, 48)
    want = _brute_sequence(rows)
    assert [(g, seq, t, s) for g, t, s, seq in got] == [(g, seq, t, s) for g, t, s, seq in want]
