"""Film festival rules and reports against SQL, plus small hand-made cases."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from opsledger.plans import film
from tests.conftest import assert_same, duck, sf_dir

ROOTS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("normalize_movies", film.normalize_movies_job, film.NORMALIZE_MOVIES_SQL),
    ("apply_movie_revisions", film.apply_movie_revisions_job, film.APPLY_MOVIE_REVISIONS_SQL),
    ("audit_budget_changes", film.audit_budget_changes_job, film.AUDIT_BUDGET_CHANGES_SQL),
    ("admit_festivals", film.admit_festivals_job, film.ADMIT_FESTIVALS_SQL),
    ("admit_screenings", film.admit_screenings_job, film.ADMIT_SCREENINGS_SQL),
    ("festival_statistics", film.festival_statistics_job, film.FESTIVAL_STATISTICS_SQL),
    ("movie_listing", film.movie_listing_job, film.MOVIE_LISTING_SQL),
    ("movie_details", film.movie_details_job, film.MOVIE_DETAILS_SQL),
    ("movie_dossiers", film.movie_dossiers_job, film.MOVIE_DOSSIERS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    path = sf_dir(root)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("root", ROOTS)
def test_audit_insert_payload(spark, root):
    path = sf_dir(root)
    got = {r.record_id: (r.changed_at, json.loads(r.new_values))
           for r in film.audit_inserts_job(spark, path).collect()}
    want = {r[0]: (r[4], json.loads(r[5])) for r in duck(path).execute(film.AUDIT_INSERTS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, (ts, payload) in got.items():
        assert set(payload) == {"title", "release_year", "budget", "status"}
        assert payload["title"] == want[k][1]["title"]
        assert payload["release_year"] == want[k][1]["release_year"]
        assert payload["status"] == want[k][1]["status"]
        b1, b2 = payload["budget"], want[k][1]["budget"]
        assert (b1 is None and b2 is None) or Decimal(str(b1)) == Decimal(str(b2))


def test_festival_overlap_example(spark):
    d = dt.date
    rows = [(1, "Café Lumière", d(2025, 1, 1), d(2025, 1, 5)),
            (2, "cafe lumiere", d(2025, 1, 5), d(2025, 1, 9)),
            (3, "CAFÉ LUMIÈRE", d(2025, 1, 8), d(2025, 1, 12)),
            (4, None, d(2025, 1, 1), d(2025, 1, 5)),
            (5, "cafe lumiere", None, d(2025, 1, 3))]
    fest = [(i, (i, f"F{i}", loc, s, e, "International"), 1, i) for i, loc, s, e in rows]
    df = spark.createDataFrame(
        fest, "movie_id long, festival struct<festival_id:long,festival_name:string,location:string,"
              "start_date:date,end_date:date,festival_type:string>, revision int, x int")
    got = dict(film.admit_festivals(df).collect())
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True}


def test_revenue_guard_and_budget_audit(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(7, 1, "A", 2028, Decimal("100"), Decimal("500")),
            (7, 2, "A", 2024, Decimal("150"), Decimal("400")),
            (7, 3, "A", 2024, Decimal("226"), None),
            (7, 4, "A", 2024, Decimal("226"), Decimal("300")),
            (7, 5, "A", 2040, Decimal("226"), Decimal("200"))]
    df = spark.createDataFrame([(*r, t) for r in rows],
                               "movie_id long, revision int, title string, release_year int, "
                               "budget decimal(18,2), revenue decimal(18,2), changed_at timestamp")
    row = film.apply_movie_revisions(df).first()
    assert (row.revenue, row.release_year, row.status, row.revisions) == (Decimal("300.00"), 2025, "Released", 5)
    audits = film.audit_budget_changes(df).collect()
    assert [(a.revision, a.old_budget, a.new_budget) for a in audits] == [(3, Decimal("150.00"), Decimal("226.00"))]


@pytest.mark.parametrize("root", ROOTS)
def test_festival_dossiers_match_sql(spark, root):
    path = sf_dir(root)
    assert_same(film.festival_dossiers_job(spark, path), duck(path), film.FESTIVAL_DOSSIERS_SQL)


def test_recent_audit_is_latest_hundred(spark):
    path = sf_dir("sf0.01")
    rows = film.recent_audit_job(spark, path).collect()
    assert 0 < len(rows) <= 100
    stamps = [(r.changed_at, r.record_id) for r in rows]
    assert stamps == sorted(stamps, reverse=True)


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_screening_conflicts_match_sql(spark, root):
    assert_same(film.screening_conflicts_job(spark, sf_dir(root)), duck(sf_dir(root)), film.SCREENING_CONFLICTS_SQL)


def test_screenings_that_meet_do_not_conflict(spark):
    """Made-up screenings of one venue: back to back, past midnight, equal times, and rows that cannot be read."""
    day = dt.date(2025, 3, 1)
    revisions = spark.createDataFrame([(1, 1, 30), (1, 2, 60), (2, 1, None)], "movie_id long, revision int, duration int")
    rows = [(1, 1, 5, day, "23:30:00"), (2, 1, 5, day + dt.timedelta(1), "00:30:00"), (3, 1, 5, day + dt.timedelta(1), "00:29:59"),
            (4, 1, 5, day, "23:30:00"), (5, 1, 6, day, "23:30:00"), (6, 2, 5, day, "23:30:00"), (7, 1, None, day, "23:30:00"),
            (8, 1, 5, None, "23:30:00"), (9, 1, 5, day, "25:00:00"), (10, 1, 5, day, None), (11, 9, 5, day, "23:30:00")]
    screenings = spark.createDataFrame(rows, "screening_id long, movie_id long, v long, screening_date date, screening_time string").selectExpr(
        "screening_id", "movie_id", "named_struct('venue_id', v) venue", "screening_date", "screening_time")
    found = {r.screening_id: r.conflicts for r in film.screening_conflicts(screenings, revisions).collect()}
    assert found == {1: 2, 2: 1, 3: 3, 4: 2}
