"""Registrations, login history, stock overwrites, actor cleansing and lookups on small made-up rows."""

import datetime as dt
import random

import pytest

from opsledger.operators.ordering import sorted_lookup
from opsledger.plans import accounts, film


def test_registrations(spark):
    # Made-up users and registrations for the test.
    users = spark.createDataFrame([(1, "alice", "Alice@Example.com")], "user_id long, username string, email string")
    new = spark.createDataFrame(
        [(1, " bob ", " BOB@example.com ", None), (2, "al", "al@example.com", "admin"),
         (3, "carol", "alice@example.com", None), (4, "bob", "other@example.com", None),
         (5, "dave", "bob@example.com", None), (6, "alice", "new@example.com", None)],
        "reg_id long, username string, email string, role string")
    ok, rejects = accounts.admit_registrations(new, users)
    assert [(r.reg_id, r.username, r.email, r.role) for r in ok.collect()] == [(1, "bob", "bob@example.com", "user")]
    got = {r.reg_id: r.reason for r in rejects.collect()}
    assert got == {2: "invalid username", 3: "email taken", 4: "username taken", 5: "email taken",
                   6: "username taken"}


def _admitted_one_by_one(users, rows):
    """Judge registrations in order, keeping the taken names and addresses in memory."""
    names = {u.username.strip(" \t\n") for u in users if u.username}
    emails = {u.email.strip(" \t\n").lower() for u in users if u.email}
    reasons = {}
    for r in sorted(rows, key=lambda r: r.reg_id):
        name, email = (r.username or "").strip(" \t\n"), (r.email or "").strip(" \t\n").lower()
        reasons[r.reg_id] = ("invalid username" if not 3 <= len(name) <= 30 else "missing email" if not email
                             else "email taken" if email in emails else "username taken" if name in names else None)
        if reasons[r.reg_id] is None:
            names.add(name)
            emails.add(email)
    return reasons


@pytest.mark.parametrize("chained", [False, True])
def test_registrations_equal_judging_one_by_one(spark, chained):
    """Made-up sign-ups, many of them rejected for one value while another row waits for the other value."""
    rng = random.Random(6)
    pick = lambda kind, i: f"{kind}{(i + rng.randint(0, 1)) // 2 if chained else rng.randint(0, 150)}"
    rows = [(i, rng.choice([" {} ", "{}"]).format(pick("name", i)), rng.choice([None, "", pick("e", i) + "@x.org", pick("E", i) + "@x.org"]), None)
            for i in range(40 if chained else 600)] + [(1000, "ab", "e1@x.org", None), (1001, None, "e2@x.org", None)]
    new = spark.createDataFrame(rows, "reg_id long, username string, email string, role string").repartition(5)
    users = spark.createDataFrame([(1, "name5", "E7@x.org"), (2, "name9", None)], "user_id long, username string, email string")
    ok, rejects = accounts.admit_registrations(new, users)
    got = {**{r.reg_id: None for r in ok.collect()}, **{r.reg_id: r.reason for r in rejects.collect()}}
    assert got == _admitted_one_by_one(users.collect(), new.collect())


def test_last_logins(spark):
    users = spark.createDataFrame([(1, True), (2, True), (3, False)], "user_id long, is_active boolean")
    t = dt.datetime(2025, 1, 1)
    logins = spark.createDataFrame([(1, t, True), (1, t + dt.timedelta(1), False), (3, t, True)],
                                   "user_id long, logged_in_at timestamp, success boolean")
    got = {r.user_id: r.last_login for r in accounts.last_logins(users, logins).collect()}
    assert got == {1: t, 2: None}


def test_set_stock(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    products = spark.createDataFrame([(1, 5, t0), (2, 7, t0)], "product_id long, stock_quantity int, updated_at timestamp")
    updates = spark.createDataFrame([(1, 1, "9"), (2, 1, " 4 "), (3, 1, "-1"), (4, 2, "7"), (5, 9, "3"), (6, 2, "x")],
                                    "update_id long, product_id long, stock_quantity string")
    out, rejects = accounts.set_stock(products, updates, t1)
    got = {r.product_id: (r.stock_quantity, r.updated_at) for r in out.collect()}
    assert got == {1: (4, t1), 2: (7, t0)}
    assert {r.update_id: r.reason for r in rejects.collect()} == {3: "invalid stock", 5: "unknown product",
                                                                 6: "invalid stock"}


def test_actor_rules_and_touches(spark):
    actors = spark.createDataFrame([(1, 1990, 1992), (2, 2023, 2024), (3, None, 2000), (4, 1980, None)],
                                   "actor_id long, birth_year int, debut_year int")
    ok, rejects = film.normalize_actors(actors)
    assert {r.actor_id: r.debut_year for r in ok.collect()} == {1: 1995, 3: 2000, 4: None}
    assert [r.actor_id for r in rejects.collect()] == [2]
    t0 = dt.datetime(2025, 1, 1)
    parents = spark.createDataFrame([(1, t0), (2, t0)], "actor_id long, updated_at timestamp")
    kids = spark.createDataFrame([(1, t0 + dt.timedelta(3)), (1, t0 + dt.timedelta(1))],
                                 "actor_id long, created_at timestamp")
    got = {r.actor_id: r.updated_at for r in film.touch_parents(parents, kids, "actor_id").collect()}
    assert got == {1: t0 + dt.timedelta(3), 2: t0}


def test_sorted_lookup(spark):
    df = spark.createDataFrame([(1, "Émile"), (2, "adam"), (3, "Zoe"), (4, "emile")], "id long, name string")
    assert [r.id for r in sorted_lookup(df, "name", "id").collect()] == [2, 1, 4, 3]
