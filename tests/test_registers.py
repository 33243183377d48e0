"""Register reports equal their SQL; account feeds equal plain Python models."""

import random
import re
from collections import Counter

import pytest

from opsledger.plans import accounts, registers
from opsledger.sources.tables import read_table
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (registers.policy_usage_job, registers.POLICY_USAGE_SQL),
    (registers.cast_lists_job, registers.CAST_LISTS_SQL),
    (registers.award_winners_job, registers.AWARD_WINNERS_SQL)])
def test_register_reports(spark, root, job, sql):
    assert_same(job(spark, sf_dir(root)), duck(sf_dir(root)), sql)


def test_directories_hold_every_entry_once(spark):
    root = sf_dir("sf0.001")
    got = {r.directory: r["count"] for r in registers.lookup_directories_job(spark, root).groupBy("directory").count().collect()}
    kinds = {r.kind: r["count"] for r in read_table(spark, root, "hospital_entries").groupBy("kind").count().collect()}
    assert got == {"doctors": kinds["doctor"], "patients": kinds["patient"], "policies": kinds["policy"],
                   "appointments": kinds["appointment"], "treatments": read_table(spark, root, "treatments").count()}


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_account_feeds(spark, root):
    root = sf_dir(root)
    requests = {r.request_id: r for r in read_table(spark, root, "app_requests").filter("kind = 'login'").collect()}
    latest = {}
    for r in requests.values():
        if r.success and r.user_id is not None:
            latest[r.user_id] = max(latest.get(r.user_id, r.submitted_at), r.submitted_at)
    active = [u.user_id for u in read_table(spark, root, "users").collect() if u.is_active]
    got = {r.user_id: r.last_login for r in accounts.last_logins_job(spark, root).collect()}
    assert got == {u: latest.get(u) for u in active}

    stock = {p.product_id: p.stock_quantity for p in read_table(spark, root, "products").collect()}
    feed = read_table(spark, root, "app_requests").filter("kind = 'stock'").distinct().collect()
    for r in sorted(feed, key=lambda r: (r.submitted_at, r.request_id)):
        text = (r.stock_quantity or "").strip()
        if r.product_id in stock and text.isdecimal() and int(text) < 2 ** 31:
            stock[r.product_id] = int(text)
    assert {r.product_id: r.stock_quantity for r in accounts.set_stock_job(spark, root).collect()} == stock

    judged = accounts.admit_registrations_job(spark, root).collect()
    admitted = [r for r in judged if r.reason is None]
    taken = {u.username.strip() for u in read_table(spark, root, "users").collect()}
    assert len({r.email for r in admitted}) == len({r.username for r in admitted}) == len(admitted) > 0
    assert not taken & {r.username for r in admitted}


def test_people_reports_match_sql(spark):
    for root in ("sf0.001", "odd"):
        con = duck(sf_dir(root))
        assert_same(registers.actor_statistics_job(spark, sf_dir(root)), con, registers.ACTOR_STATISTICS_SQL)
        assert_same(registers.film_dashboard_job(spark, sf_dir(root)), con, registers.FILM_DASHBOARD_SQL)


def test_patients_are_linked_as_one_by_one(spark):
    """Made-up patients: few names, phones and addresses, so that chains and a much shared phone arise."""
    rng = random.Random(2)
    rows = [(i, "patient", rng.choice([" Ann Lee", "ANN LEE ", "Bo", "Cy\t", "", None]), rng.choice([None, "", "-", f"+1 ({rng.randint(0, 40)}) 2-3"]),
             rng.choice([None, " ", f"A{rng.randint(0, 40)}@x.org", f"a{rng.randint(0, 40)}@X.org "])) for i in range(300)]
    rows += [(1000 + i, "patient", "Di", "555", None) for i in range(200)] + [(7, "doctor", "Di", "555", None)]
    entries = spark.createDataFrame(rows, "entry_id long, kind string, name string, contact string, email string")
    person = {r[0]: r[0] for r in rows if r[1] == "patient"}
    seen = {}
    for i, kind, name, contact, email in rows:
        for shared in (re.sub("[^0-9]", "", contact or ""), (email or "").strip().lower()):
            if kind == "patient" and (name or "").strip() and shared:
                first = seen.setdefault((name.strip().lower(), shared), i)
                old, new = sorted((person[first], person[i]), reverse=True)
                person = {k: new if v == old else v for k, v in person.items()}
    size = Counter(person.values())
    found = {r.patient_id: (r.person_id, r.records) for r in registers.link_patients(entries).collect()}
    assert found == {i: (p, size[p]) for i, p in person.items()} and max(size.values()) >= 200
