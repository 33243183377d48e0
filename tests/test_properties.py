"""Order-dependent rules against plain row-at-a-time models, and results independent of partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsledger.operators.folds import admit_within_cap
from opsledger.operators.scans import id_bucket, running_sum_before
from opsledger.plans import retail
from opsledger.sources.tables import read_table
from tests.conftest import rows_of_spark, sf_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def number_model(rows):
    """Fill order numbers one order at a time, as a trigger would."""
    out, top = {}, {}
    for order_id, day, number in sorted(rows):
        if number is None:
            suffix = top.get(day, 0) + 1
            out[order_id] = f"ORD-{day:%Y%m%d}-{suffix:04d}"
        else:
            suffix = int(number.rsplit("-", 1)[1])
            out[order_id] = number
        top[day] = max(top.get(day, 0), suffix)
    return out


orders_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(1, 20000))), min_size=1, max_size=25)


@SETTINGS
@given(orders=orders_strategy, width=st.integers(1, 6))
def test_order_numbers_match_model(spark, orders, width):
    base = dt.date(2025, 3, 1)
    rows = []
    for i, (d, sfx) in enumerate(orders):
        day = base + dt.timedelta(days=d)
        rows.append((i + 1, day, None if sfx is None else f"ORD-{day:%Y%m%d}-{sfx:04d}"))
    df = spark.createDataFrame(
        [(i, n, dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)) for i, day, n in rows],
        "order_id long, order_number string, order_date timestamp")
    got = dict(retail.order_numbers(df, bucket_width=width).collect())
    assert got == number_model(rows)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 9)), min_size=1, max_size=30),
       width=st.integers(1, 8))
def test_running_sum_matches_model(spark, values, width):
    rows = [(i, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    got = {r.id: r.before for r in running_sum_before(df, ["k"], ["id"], id_bucket("id", width),
                                                      F.col("v"), "before").collect()}
    seen = {}
    for i, k, v in rows:
        assert got[i] == seen.get(k, 0)
        seen[k] = seen.get(k, 0) + v


@SETTINGS
@given(payments=st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-20, 80))),
                         min_size=1, max_size=20),
       caps=st.lists(st.integers(-10, 120), min_size=3, max_size=3))
def test_admission_matches_model(spark, payments, caps):
    rows = [(i, b, None if a is None else Decimal(a), Decimal(caps[b])) for i, (b, a) in enumerate(payments)]
    df = spark.createDataFrame(rows, "pid long, bill long, amount decimal(18,2), cap decimal(18,2)")
    got = dict(admit_within_cap(df, "bill", ["pid"], "amount", "cap").select("pid", "accepted").collect())
    acc, want = {}, {}
    for pid, bill, amount, cap in rows:
        ok = bill not in acc or amount is None or acc[bill] + amount <= cap
        acc.setdefault(bill, Decimal(0))
        if ok:
            acc[bill] += amount or 0
        want[pid] = ok
    assert got == want


def test_results_do_not_depend_on_partition_count(spark):
    path = sf_dir("odd")
    orders, lines = read_table(spark, path, "pos_orders"), read_table(spark, path, "order_lines")
    products = read_table(spark, path, "products")
    results = []
    for n in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        results.append((rows_of_spark(retail.daily_sales_summary(orders.repartition(n), lines.repartition(n))),
                        rows_of_spark(retail.inventory_ledger(lines.repartition(n), products))))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def guard_model(revisions):
    """Apply cleaned revisions one at a time, keeping revenue from falling while both sides are known."""
    stored = None
    for _, revenue in sorted(revisions):
        if stored is not None and revenue is not None and revenue < stored:
            continue
        stored = revenue
    return stored


@SETTINGS
@given(movies=st.lists(st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=1, max_size=6),
                       min_size=1, max_size=5))
def test_revenue_guard_matches_model(spark, movies):
    from opsledger.plans import film
    t = dt.datetime(2025, 1, 1)
    rows = [(m, r + 1, "T", 2020, Decimal(10), None if v is None else Decimal(v), t)
            for m, revs in enumerate(movies) for r, v in enumerate(revs)]
    df = spark.createDataFrame(rows, "movie_id long, revision int, title string, release_year int, "
                                     "budget decimal(18,2), revenue decimal(18,2), changed_at timestamp")
    got = {r.movie_id: r.revenue for r in film.apply_movie_revisions(df).collect()}
    want = {m: guard_model([(r + 1, None if v is None else Decimal(v)) for r, v in enumerate(revs)])
            for m, revs in enumerate(movies)}
    assert got == want


def festival_model(festivals):
    """Admit festivals in id order per location; only accepted ones block later ones."""
    kept, out = {}, {}
    for fid, loc, start, end in sorted(festivals):
        if loc is None or start is None or end is None:
            out[fid] = True
            continue
        clash = any(start <= e and s <= end for s, e in kept.get(loc.lower(), []))
        out[fid] = not clash
        if not clash:
            kept.setdefault(loc.lower(), []).append((start, end))
    return out


@SETTINGS
@given(fests=st.lists(st.tuples(st.sampled_from(["Rome", "rome", "Oslo", None]),
                                st.one_of(st.none(), st.integers(0, 30)), st.integers(0, 6)),
                      min_size=1, max_size=12))
def test_festival_admission_matches_model(spark, fests):
    from opsledger.plans import film
    base = dt.date(2025, 1, 1)
    rows = []
    for i, (loc, s, length) in enumerate(fests):
        start = None if s is None else base + dt.timedelta(days=s)
        end = None if start is None else start + dt.timedelta(days=length)
        rows.append((i + 1, loc, start, end))
    df = spark.createDataFrame(
        [(i, (i, f"F{i}", loc, s, e, "Regional")) for i, loc, s, e in rows],
        "movie_id long, festival struct<festival_id:long,festival_name:string,location:string,"
        "start_date:date,end_date:date,festival_type:string>")
    got = dict(film.admit_festivals(df).collect())
    assert got == festival_model(rows)
