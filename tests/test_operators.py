"""General operators on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimloom.functions.dates import day_folder
from dimloom.operators.chains import chain_ends
from dimloom.operators.history import as_of_lookup, with_validity
from dimloom.operators.keys import assign_keys
from dimloom.operators.latest import latest_per_key
from dimloom.operators.lookups import lookup
from dimloom.operators.profile import content_digest, profile_columns
from dimloom.plans.audits import repeated_order_lines

D = dt.date


def test_keys_are_gap_free_and_follow_order(spark):
    rows = [(i * 7 % 1000, f"n{i}") for i in range(1000)] + [(None, "null id"), (5, "n5 copy")]
    df = spark.createDataFrame(rows, "id bigint, name string").repartition(13)
    out = assign_keys(df, ["id", "name"], "k", start_after=100, partitions=7).collect()
    keys = sorted(r.k for r in out)
    assert keys == list(range(101, 101 + len(rows)))
    ordered = [(r.id, r.name) for r in sorted(out, key=lambda r: r.k)]
    assert ordered == sorted(((r[0], r[1]) for r in rows), key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 37 % 5000).alias("id"))
    a = {r.id: r.k for r in assign_keys(df.repartition(3), ["id"], "k", partitions=3).collect()}
    b = {r.id: r.k for r in assign_keys(df.repartition(17), ["id"], "k", partitions=11).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


# Supplier versions with the cases of a type-2 history: unchanged, changed
# once, changed twice in one day, backdated, and new.
HISTORY = [
    (1, 1, D(2013, 1, 1), D(2099, 1, 1), "Y"),
    (2, 5, D(2013, 1, 1), D(2021, 6, 21), "N"),
    (5, 5, D(2021, 6, 22), D(2099, 1, 1), "Y"),
    (3, 7, D(2013, 1, 1), D(2021, 6, 21), "N"),
    (6, 7, D(2021, 6, 22), D(2021, 6, 21), "N"),
    (9, 7, D(2021, 6, 22), D(2099, 1, 1), "Y"),
    (4, 9, D(2013, 1, 1), D(2021, 6, 21), "N"),
    (7, 9, D(2021, 6, 22), D(2019, 12, 31), "N"),
    (10, 9, D(2020, 1, 1), D(2099, 1, 1), "Y"),
    (8, 14, D(2021, 6, 22), D(2099, 1, 1), "Y"),
]


def test_validity_intervals(spark):
    dim = spark.createDataFrame([(k, m, f) for k, m, f, _, _ in HISTORY],
                                "SupplierKey bigint, SupplierID bigint, ValidFromDate date")
    got = {tuple(r) for r in with_validity(dim, "SupplierID", "SupplierKey").collect()}
    assert got == set(HISTORY)


def test_as_of_lookup(spark):
    hist = spark.createDataFrame(HISTORY, "SupplierKey bigint, SupplierID bigint, ValidFromDate date, "
                                          "ValidToDate date, ActiveMember string")
    cases = [(1, D(2012, 12, 31), [None]), (1, D(2099, 1, 1), [1]), (1, D(2099, 1, 2), [None]),
             (5, D(2021, 6, 21), [2]), (5, D(2021, 6, 22), [5]), (7, D(2021, 6, 22), [9]),
             (9, D(2020, 6, 1), [4, 10]), (14, D(2021, 6, 21), [None]), (99, D(2021, 6, 22), [None]),
             (5, None, [None])]
    facts = spark.createDataFrame([(i, s, d) for i, (s, d, _) in enumerate(cases)],
                                  "line bigint, sid bigint, at date")
    out = as_of_lookup(facts, hist, "sid", "at", "SupplierID", {"SupplierKey": "key"}).collect()
    for i, (_, _, want) in enumerate(cases):
        assert sorted((r.key for r in out if r.line == i), key=lambda k: (k is not None, k)) == want


def test_as_of_lookup_with_a_busy_member(spark):
    # Member 1 changes several times a day; some versions end before they start, a few overlap, the last stays open.
    start = D(2015, 1, 1).toordinal()
    spans = [(k, 1, start + k // 3, start + k // 3 + k % 4 - 1) for k in range(3000)]
    spans += [(3000, 1, start + 1000, D(2099, 1, 1).toordinal()), (3001, 2, start, D(2099, 1, 1).toordinal())]
    hist = spark.createDataFrame([(k, m, D.fromordinal(a), D.fromordinal(b)) for k, m, a, b in spans],
                                 "SupplierKey bigint, SupplierID bigint, ValidFromDate date, ValidToDate date")
    days = [(i, i % 3, start - 5 + i) for i in range(1200)]
    facts = spark.createDataFrame([(i, m, D.fromordinal(d)) for i, m, d in days], "line bigint, sid bigint, at date")
    out = as_of_lookup(facts, hist, "sid", "at", "SupplierID", {"SupplierKey": "key"})
    want = []
    for i, m, d in days:
        keys = [k for k, member, a, b in spans if member == m and a <= d <= b]
        want += [(i, k) for k in keys or [None]]
    order = lambda pair: (pair[0], pair[1] is not None, pair[1] or 0)
    assert sorted(((r.line, r.key) for r in out.collect()), key=order) == sorted(want, key=order)


def test_chains_end_at_their_last_node_or_in_the_smallest_of_a_cycle(spark):
    long = [(i, i + 1) for i in range(100, 160)]
    cases = {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (999, 4), 5: (None, 5), 6: (4, 4),
             12: (11, 10), 11: (10, 10), 10: (12, 10), 20: (12, 10), 160: (161, 160)}
    ring = {i: 200 + (i - 199) % 37 for i in range(200, 237)}
    rows = long + [(k, t) for k, (t, _) in cases.items()] + list(ring.items())
    want = {k: e for k, (_, e) in cases.items()} | {i: 160 for i, _ in long} | {i: 200 for i in ring}
    out = chain_ends(spark.createDataFrame(rows, "id bigint, to bigint"), "id", "to", "last")
    assert {r.id: r["last"] for r in out.collect()} == want and out.count() == len(rows)
    assert chain_ends(spark.createDataFrame([], "id bigint, to bigint"), "id", "to", "last").count() == 0


def test_content_digests_see_every_change_but_no_order(spark):
    def digest(rows):
        df = spark.createDataFrame(rows, "a string, b string").repartition(3)
        return df.agg(content_digest(df.columns)).first()[0]
    rows = [("x", "y"), ("x", "y"), (None, "z"), ("", None)]
    assert digest(rows) == digest(rows[::-1])
    others = [rows[1:], [("x", "Y"), *rows[1:]], [*rows[:2], ("z", None), rows[3]], [*rows[:3], (None, None)], []]
    assert len({digest(rows), *map(digest, others)}) == 1 + len(others)


def test_lookup_keeps_rows_with_repeated_and_null_keys(spark):
    base = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    table = spark.createDataFrame([(2, "b"), (2, "b"), (3, "c")], "k bigint, v string")
    out = lookup(base, table, "k", "k", {"v": "v"}).collect()
    assert sorted((r.k or -1, r.v or "") for r in out) == [(-1, ""), (1, ""), (2, "b"), (2, "b")]


def test_latest_per_key_is_order_independent(spark):
    rows = [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "x"), (1, 15, "c")]
    df = spark.createDataFrame(rows, "id bigint, v bigint, s string")
    a = sorted(tuple(r) for r in latest_per_key(df, "id", "v").collect())
    b = sorted(tuple(r) for r in latest_per_key(df.union(df).repartition(5), "id", "v").collect())
    assert a == b == [(1, 20, "b"), (2, 5, "x")]


def test_profile(spark):
    df = spark.createDataFrame([(D(2020, 1, 1),), (None,), (D(2020, 1, 1),), (D(2021, 5, 2),)], "d date")
    r = profile_columns(df, ["d"]).first()
    assert (r.row_count, r.null_count, r.distinct_count, r.min_value, r.max_value) == \
        (4, 1, 2, D(2020, 1, 1), D(2021, 5, 2))


def test_lookup_gives_the_same_rows_by_any_join(spark):
    base = spark.range(0, 2000).select((F.col("id") % 50).alias("k"), F.col("id"))
    # One key holds a third of the rows, as a hot customer or item would.
    hot = spark.range(0, 1000).select(F.lit(7).cast("bigint").alias("k"), (F.col("id") + 5000).alias("id"))
    rows = base.unionByName(hot)
    table = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    a = sorted(tuple(r) for r in lookup(rows, table, "k", "k", {"v": "v"}).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    b = sorted(tuple(r) for r in lookup(rows, table, "k", "k", {"v": "v"}).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert a == b and len(a) == 3000


def test_keys_with_one_hot_leading_value(spark):
    # A third of the rows share the leading sort value; they still number in order.
    hot = spark.range(0, 3000).select(F.lit(1).cast("bigint").alias("g"), F.col("id").alias("v"))
    rest = spark.range(0, 6000).select((F.col("id") % 300 + 2).alias("g"), F.col("id").alias("v"))
    df = hot.unionByName(rest)
    out = assign_keys(df, ["g", "v"], "k", partitions=6)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
    rows = sorted((r.k, r.g, r.v) for r in out.collect())
    assert [k for k, _, _ in rows] == list(range(1, 9001))
    assert [(g, v) for _, g, v in rows] == sorted((g, v) for _, g, v in rows)


def test_day_folders(spark):
    days = spark.createDataFrame([(D(2021, 4, 8),), (None,)], "day date")
    assert [r[0] for r in days.select(day_folder("day")).collect()] == ["2021/04/08", None]


def test_latest_per_key_shuffles_whole_rows_once(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (None, 1, None), (2, None, "d")], "id int, v int, t string")
    latest = latest_per_key(df, "id", "v")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert {tuple(r) for r in latest.collect()} == {(1, 2, "c"), (None, 1, None), (2, None, "d")}


def test_versions_are_counted_over_repeated_lines_only(spark):
    rows = [(1, "2021-01-01", "a"), (1, "2021-01-02", "a"), (2, "2021-01-01", "a"), (None, None, "a"), (None, None, "b")]
    lines = spark.createDataFrame(rows, "order_line_id long, last_edited_when string, source_file string")
    found = repeated_order_lines(lines)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2, 1), (None, 2, 0, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("Expand"):]
