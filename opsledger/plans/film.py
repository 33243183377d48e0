"""Film festival: movie revisions, cleansing rules, audit trail, screenings and festival reports.

``movie_revisions`` holds every written state of a movie; the highest
revision is the current row.  Festivals and venues arrive nested in the movie
and screening rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.money import money, ratio_cents
from opsledger.functions.text import insensitive_key
from opsledger.operators.folds import admit_non_overlapping
from opsledger.operators.scans import running_sum_before
from opsledger.operators.versions import distinct_by, latest_by
from opsledger.plans.sqltext import half_up_div
from opsledger.sources.tables import read_table, read_tables

# Reporting date, and the movie cleansing limits: budget and revenue caps, and how far
# beyond the current year a release year may lie before it is reset to the current year.
AS_OF = dt.date(2025, 12, 31)
BUDGET_CAP = "1000000000.00"
REVENUE_CAP = "5000000000.00"
FUTURE_YEARS = 5

# ---------------------------------------------------------------- cleansing

def normalize_movies(revisions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Clean every written movie state.

    A release year beyond the current year + 5 becomes the current year; then
    status is ``Released`` up to the current year and ``Upcoming`` otherwise
    (also for a missing year, overriding the stored status); budget and revenue
    are capped.  The cap is written with ``when`` so NULL stays NULL.
    """
    year = as_of.year
    fixed_year = F.when(F.col("release_year") > year + FUTURE_YEARS, F.lit(year)).otherwise(F.col("release_year"))
    budget_cap, revenue_cap = F.lit(BUDGET_CAP).cast("decimal(18,2)"), F.lit(REVENUE_CAP).cast("decimal(18,2)")
    return (revisions
            .withColumn("release_year", fixed_year)
            .withColumn("status", F.when(F.col("release_year") <= year, "Released").otherwise("Upcoming"))
            .withColumn("budget", F.when(F.col("budget") > budget_cap, budget_cap).otherwise(F.col("budget")))
            .withColumn("revenue", F.when(F.col("revenue") > revenue_cap, revenue_cap).otherwise(F.col("revenue"))))


def current_movies(revisions: DataFrame) -> DataFrame:
    """Highest revision of every movie, as stored."""
    return latest_by(revisions, ["movie_id"], ["revision"])


def roi(revenue="revenue", budget="budget") -> F.Column:
    """Return on investment in percent, half up to cents; NULL for a zero or missing budget."""
    rev, bud = F.col(revenue), F.col(budget)
    return F.when(bud != 0, ratio_cents((rev - bud) * 100, bud))


def apply_movie_revisions(revisions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Fold each movie's revisions into its final stored row.

    Each written state is cleaned first.  Revenue never decreases while both
    sides are known: the stored revenue is the running maximum since the last
    NULL, computed with two aggregates instead of an ordered per-movie loop.
    Status follows the cleaned year (a year moving from the future to the
    current year releases the movie, which the cleaning already implies).
    """
    clean = normalize_movies(revisions, as_of)
    last = clean.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "release_year", "budget", "revenue", "status"), "revision").alias("_last"),
        F.count_distinct("revision").cast("int").alias("revisions"),
        F.max(F.when(F.col("revenue").isNull(), F.col("revision"))).alias("_last_null"))
    since_null = (clean.select("movie_id", "revision", "revenue")
                  .join(last.select("movie_id", "_last_null"), "movie_id")
                  .filter(F.col("revision") > F.coalesce("_last_null", F.lit(0)))
                  .groupBy("movie_id").agg(F.max("revenue").alias("_guarded")))
    return (last.join(since_null, "movie_id", "left")
            .select("movie_id", "_last.title", "_last.release_year", "_last.budget",
                    F.when(F.col("_last.revenue").isNotNull(), F.col("_guarded")).alias("revenue"),
                    "_last.status", "revisions"))


def audit_inserts(revisions: DataFrame) -> DataFrame:
    """One ``INSERT`` audit row per movie with its first written values as JSON (NULLs kept)."""
    first = revisions.filter(F.col("revision") == 1)
    payload = F.to_json(F.struct("title", "release_year", "budget", "status"), {"ignoreNullFields": "false"})
    return first.select(F.col("movie_id").alias("record_id"), F.lit("Movie").alias("table_name"),
                        F.lit("INSERT").alias("action_type"), F.lit("SYSTEM").alias("changed_by"),
                        "changed_at", payload.alias("new_values"))


def audit_budget_changes(revisions: DataFrame) -> DataFrame:
    """One ``UPDATE`` audit row when a revision moves the budget by more than half the old one."""
    prev = Window.partitionBy("movie_id").orderBy("revision")
    d = revisions.select("movie_id", "revision", "budget", "changed_at",
                         F.lag("budget").over(prev).alias("old_budget"))
    moved = F.abs(F.col("budget") - F.col("old_budget")) > F.col("old_budget") * F.lit("0.5").cast("decimal(2,1)")
    return (d.filter(F.col("budget").isNotNull() & F.col("old_budget").isNotNull() & moved)
             .select("movie_id", "revision", F.lit("Movie").alias("table_name"),
                     F.lit("UPDATE").alias("action_type"), "old_budget",
                     F.col("budget").alias("new_budget"), "changed_at"))


def run_movie_revisions(revisions: DataFrame, out_root: str, as_of: dt.date = AS_OF) -> dict[str, str]:
    """Write the current movie table and the audit log; a rerun rewrites the same tables."""
    paths = {"movies": os.path.join(out_root, "movies"), "audit": os.path.join(out_root, "audit_log")}
    apply_movie_revisions(revisions, as_of).write.mode("overwrite").parquet(paths["movies"])
    inserts = audit_inserts(revisions).select(
        "record_id", "table_name", "action_type", "changed_by", "changed_at",
        F.lit(None).cast("string").alias("old_values"), "new_values")
    updates = audit_budget_changes(revisions).select(
        F.col("movie_id").alias("record_id"), "table_name", "action_type",
        F.lit("SYSTEM").alias("changed_by"), "changed_at",
        F.to_json(F.struct(F.col("old_budget").alias("budget"))).alias("old_values"),
        F.to_json(F.struct(F.col("new_budget").alias("budget"))).alias("new_values"))
    inserts.unionByName(updates).write.mode("overwrite").parquet(paths["audit"])
    return paths


# ---------------------------------------------------------------- festivals and screenings

def festivals(revisions: DataFrame) -> DataFrame:
    """Distinct festivals named by any movie revision, one per festival id."""
    return distinct_by(revisions.filter(F.col("festival").isNotNull()).select("festival.*"), "festival_id")


def admit_festivals(revisions: DataFrame) -> DataFrame:
    """Reject a festival overlapping an earlier accepted one at the same location.

    Locations compare case- and accent-insensitively; festivals are taken in id
    order and only accepted ones block later ones.  A NULL location or date
    never conflicts.
    """
    return admit_non_overlapping(festivals(revisions), insensitive_key("location"), ["festival_id"],
                                 "festival_id", "start_date", "end_date")


def admit_screenings(screenings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Cap tickets at venue capacity and reject screenings outside their movie's festival."""
    fest = current_movies(revisions).select("movie_id", F.col("festival.start_date").alias("_start"),
                                            F.col("festival.end_date").alias("_end"))
    s = screenings.join(fest, "movie_id", "left")
    cap = F.col("venue.capacity")
    sold = F.when(F.col("tickets_sold").isNotNull() & cap.isNotNull(),
                  F.least(F.col("tickets_sold"), cap)).otherwise(F.col("tickets_sold"))
    outside = (F.col("screening_date") < F.col("_start")) | (F.col("screening_date") > F.col("_end"))
    return s.select("screening_id", sold.cast("int").alias("tickets_sold"),
                    (~F.coalesce(outside, F.lit(False))).alias("accepted"))


def _screening_sums(screenings: DataFrame) -> DataFrame:
    """Per movie: screenings, tickets and ticket revenue (combined map-side, so a busy movie is cheap)."""
    return screenings.groupBy("movie_id").agg(
        F.count("screening_id").alias("_screenings"),
        F.sum("tickets_sold").alias("_tickets"),
        F.sum(F.col("ticket_price") * F.col("tickets_sold")).alias("_revenue"))


def festival_statistics(revisions: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per festival: current movies, their screenings, tickets, ticket revenue and mean budget."""
    cur = current_movies(revisions).select("movie_id", F.col("festival.festival_id").alias("festival_id"),
                                           "budget")
    per_movie = cur.join(_screening_sums(screenings), "movie_id", "left")
    stats = per_movie.filter(F.col("festival_id").isNotNull()).groupBy("festival_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum(F.coalesce("_screenings", F.lit(0))).alias("screenings"),
        F.sum("_tickets").alias("tickets"),
        F.sum("_revenue").alias("revenue"),
        ratio_cents(F.sum("budget"), F.count("budget")).alias("avg_budget"))
    fest = festivals(revisions).select("festival_id", "festival_name")
    return (fest.join(stats, "festival_id", "left")
            .select("festival_id", "festival_name",
                    F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
                    F.coalesce("screenings", F.lit(0)).cast("long").alias("screenings"),
                    F.col("tickets").cast("long").alias("tickets"),
                    money(F.col("revenue")).alias("revenue"), "avg_budget"))


def movie_listing(revisions: DataFrame) -> DataFrame:
    """Current movies with festival, director and ROI; newest release year first."""
    return (current_movies(revisions)
            .select("movie_id", "title", "release_year", "budget", "revenue", roi().alias("roi"),
                    F.col("festival.festival_name").alias("festival_name"), "director_name")
            .orderBy(F.col("release_year").desc_nulls_last(), "movie_id"))


def movie_details(revisions: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per current movie: ROI, festival, director and number of screenings."""
    counts = screenings.groupBy("movie_id").agg(F.count("screening_id").alias("_n"))
    return (current_movies(revisions).join(counts, "movie_id", "left")
            .select("movie_id", "title", roi().alias("roi"),
                    F.col("festival.festival_name").alias("festival_name"), "director_name",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("screenings")))


DOSSIER_SCREENING = ("array<struct<screening_id:bigint,venue_name:string,screening_date:date,"
                     "screening_time:string,tickets_sold:int,revenue:decimal(18,2)>>")


def movie_dossiers(revisions: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per movie: header with ROI and its screenings ordered by date, time and id (NULLs first)."""
    entry = F.struct(F.col("screening_date").alias("k1"), F.col("screening_time").alias("k2"),
                     F.col("screening_id").alias("k3"), F.col("venue.venue_name").alias("venue_name"),
                     "tickets_sold", money(F.col("ticket_price") * F.col("tickets_sold")).alias("revenue"))
    grouped = screenings.groupBy("movie_id").agg(F.sort_array(F.collect_list(entry)).alias("_s"))
    shaped = F.transform("_s", lambda x: F.struct(
        x["k3"].alias("screening_id"), x["venue_name"], x["k1"].alias("screening_date"),
        x["k2"].alias("screening_time"), x["tickets_sold"], x["revenue"]))
    return (current_movies(revisions).join(grouped, "movie_id", "left")
            .select("movie_id", "title", roi().alias("roi"),
                    F.coalesce(shaped, F.array().cast(DOSSIER_SCREENING)).cast(DOSSIER_SCREENING)
                    .alias("screenings")))


def write_dossiers(dossiers: DataFrame, path: str) -> str:
    """Write dossiers as JSON lines, keeping NULL fields."""
    dossiers.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


# ---------------------------------------------------------------- jobs

def _rev(spark, root):
    return read_table(spark, root, "movie_revisions")


def normalize_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_movies(_rev(spark, root)).select(
        "movie_id", "revision", "release_year", "status", "budget", "revenue")


def apply_movie_revisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the current movie table and audit log into a fresh folder and return the movies written."""
    from opsledger.session import scratch_path
    paths = run_movie_revisions(_rev(spark, root), scratch_path(spark, "movie-revisions"))
    return spark.read.parquet(paths["movies"])


def audit_inserts_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_inserts(_rev(spark, root))


def audit_budget_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_budget_changes(_rev(spark, root))


def admit_festivals_job(spark: SparkSession, root: str) -> DataFrame:
    return admit_festivals(_rev(spark, root))


def admit_screenings_job(spark: SparkSession, root: str) -> DataFrame:
    return admit_screenings(read_table(spark, root, "screenings"), _rev(spark, root))


def festival_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return festival_statistics(_rev(spark, root), read_table(spark, root, "screenings"))


def movie_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_listing(_rev(spark, root))


def movie_details_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_details(_rev(spark, root), read_table(spark, root, "screenings"))


def movie_dossiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the dossiers as JSON into a fresh folder and return them."""
    from opsledger.session import scratch_path
    staged = scratch_path(spark, "movie-dossiers-staged")
    movie_dossiers(_rev(spark, root), read_table(spark, root, "screenings")).write.parquet(staged)
    dossiers = spark.read.parquet(staged)
    write_dossiers(dossiers, scratch_path(spark, "movie-dossiers"))
    return dossiers


FESTIVAL_MOVIE = "array<struct<movie_id:bigint,title:string,director_name:string>>"
FESTIVAL_SCREENING = ("array<struct<screening_id:bigint,movie_id:bigint,venue_name:string,screening_date:date,"
                      "screening_time:string,tickets_sold:int>>")


def festival_dossiers(revisions: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per festival: its statistics, its current movies with director, and its screenings by date and time."""
    stats = festival_statistics(revisions, screenings)
    cur = current_movies(revisions).select("movie_id", "title", "director_name",
                                           F.col("festival.festival_id").alias("festival_id"))
    movies = (cur.filter(F.col("festival_id").isNotNull()).groupBy("festival_id")
              .agg(F.sort_array(F.collect_list(F.struct("movie_id", "title", "director_name"))).alias("_m")))
    entry = F.struct(F.col("screening_date").alias("k1"), F.col("screening_time").alias("k2"),
                     F.col("screening_id").alias("k3"), "movie_id", F.col("venue.venue_name").alias("venue_name"),
                     "tickets_sold")
    shows = (screenings.join(cur.select("movie_id", "festival_id"), "movie_id")
             .filter(F.col("festival_id").isNotNull())
             .groupBy("festival_id").agg(F.sort_array(F.collect_list(entry)).alias("_s")))
    shaped = F.transform("_s", lambda x: F.struct(
        x["k3"].alias("screening_id"), x["movie_id"], x["venue_name"], x["k1"].alias("screening_date"),
        x["k2"].alias("screening_time"), x["tickets_sold"]))
    return (stats.join(movies, "festival_id", "left").join(shows, "festival_id", "left")
            .select("*", F.coalesce("_m", F.array().cast(FESTIVAL_MOVIE)).alias("movie_list"),
                    F.coalesce(shaped, F.array().cast(FESTIVAL_SCREENING)).cast(FESTIVAL_SCREENING)
                    .alias("screening_list"))
            .drop("_m", "_s"))


def festival_dossiers_job(spark: SparkSession, root: str) -> DataFrame:
    return festival_dossiers(_rev(spark, root), read_table(spark, root, "screenings"))


def recent_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all movie revisions into a fresh folder and report the 100 latest audit rows written."""
    from opsledger.session import scratch_path
    paths = run_movie_revisions(_rev(spark, root), scratch_path(spark, "movie-revisions"))
    return recent_audit(spark.read.parquet(paths["audit"]))


# ---------------------------------------------------------------- DuckDB cross-checks

_CUR = """cur AS (SELECT * FROM movie_revisions
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY revision DESC) = 1)"""

# ROI in cents, exact: sign * floor((2 * |a * 10000| + |b|) / (2 * |b|)) with a, b in cents.
_ROI = """CASE WHEN budget IS NULL OR budget = 0 OR revenue IS NULL THEN NULL ELSE
  CAST(CAST(sign(CAST((revenue - budget) * 100 AS HUGEINT)) * sign(CAST(budget * 100 AS HUGEINT))
   * ((2 * abs(CAST((revenue - budget) * 100 AS HUGEINT)) * 10000 + abs(CAST(budget * 100 AS HUGEINT)))
      // (2 * abs(CAST(budget * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END"""

NORMALIZE_MOVIES_SQL = """
SELECT movie_id, revision, y AS release_year,
       CASE WHEN y <= 2025 THEN 'Released' ELSE 'Upcoming' END AS status,
       CASE WHEN budget > 1000000000 THEN CAST(1000000000 AS DECIMAL(18,2)) ELSE budget END AS budget,
       CASE WHEN revenue > 5000000000 THEN CAST(5000000000 AS DECIMAL(18,2)) ELSE revenue END AS revenue
FROM (SELECT *, CASE WHEN release_year > 2030 THEN 2025 ELSE release_year END AS y FROM movie_revisions)
"""

APPLY_MOVIE_REVISIONS_SQL = f"""
WITH RECURSIVE n AS ({NORMALIZE_MOVIES_SQL.replace('SELECT movie_id, revision,', 'SELECT movie_id, revision, title,')}),
walk AS (
  SELECT movie_id, revision, title, release_year, budget, revenue, status FROM n WHERE revision = 1
  UNION ALL
  SELECT n.movie_id, n.revision, n.title, n.release_year, n.budget,
         CASE WHEN n.revenue IS NOT NULL AND w.revenue IS NOT NULL AND n.revenue < w.revenue
              THEN w.revenue ELSE n.revenue END,
         CASE WHEN w.release_year > 2025 AND n.release_year <= 2025 THEN 'Released' ELSE n.status END
  FROM walk w JOIN n ON n.movie_id = w.movie_id
   AND n.revision = (SELECT MIN(revision) FROM n n2 WHERE n2.movie_id = w.movie_id AND n2.revision > w.revision))
SELECT w.movie_id, w.title, w.release_year, w.budget, w.revenue, w.status,
       CAST((SELECT COUNT(DISTINCT revision) FROM movie_revisions m WHERE m.movie_id = w.movie_id) AS INTEGER)
         AS revisions
FROM walk w
WHERE w.revision = (SELECT MAX(revision) FROM movie_revisions m WHERE m.movie_id = w.movie_id)
"""

AUDIT_INSERTS_SQL = """
SELECT movie_id AS record_id, 'Movie' AS table_name, 'INSERT' AS action_type, 'SYSTEM' AS changed_by,
       changed_at,
       to_json(struct_pack(title := title, release_year := release_year, budget := budget,
                           status := status)) AS new_values
FROM movie_revisions WHERE revision = 1
"""

AUDIT_BUDGET_CHANGES_SQL = """
SELECT movie_id, revision, 'Movie' AS table_name, 'UPDATE' AS action_type, old_budget,
       budget AS new_budget, changed_at
FROM (SELECT *, LAG(budget) OVER (PARTITION BY movie_id ORDER BY revision) AS old_budget
      FROM movie_revisions)
WHERE budget IS NOT NULL AND old_budget IS NOT NULL AND abs(budget - old_budget) > 0.5 * old_budget
"""

_FESTIVALS = """fest AS (SELECT DISTINCT ON (festival.festival_id) festival.* FROM movie_revisions
         WHERE festival IS NOT NULL ORDER BY festival.festival_id)"""

ADMIT_FESTIVALS_SQL = f"""
WITH RECURSIVE {_FESTIVALS},
seq AS (SELECT *, lower(strip_accents(location)) AS loc,
               row_number() OVER (PARTITION BY lower(strip_accents(location)) ORDER BY festival_id) AS rn
        FROM fest WHERE location IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
walk AS (
  SELECT loc, rn, festival_id, TRUE AS accepted, [struct_pack(s := start_date, e := end_date)] AS kept
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.loc, s.rn, s.festival_id,
         len(list_filter(w.kept, lambda k: s.start_date <= k.e AND k.s <= s.end_date)) = 0,
         CASE WHEN len(list_filter(w.kept, lambda k: s.start_date <= k.e AND k.s <= s.end_date)) = 0
              THEN list_append(w.kept, struct_pack(s := s.start_date, e := s.end_date)) ELSE w.kept END
  FROM walk w JOIN seq s ON s.loc = w.loc AND s.rn = w.rn + 1)
SELECT festival_id, accepted FROM walk
UNION ALL
SELECT festival_id, TRUE FROM fest WHERE location IS NULL OR start_date IS NULL OR end_date IS NULL
"""

ADMIT_SCREENINGS_SQL = f"""
WITH {_CUR}
SELECT s.screening_id,
       CAST(CASE WHEN s.tickets_sold IS NOT NULL AND s.venue.capacity IS NOT NULL
                 THEN LEAST(s.tickets_sold, s.venue.capacity) ELSE s.tickets_sold END AS INTEGER) AS tickets_sold,
       NOT COALESCE(s.screening_date < c.festival.start_date OR s.screening_date > c.festival.end_date, FALSE)
         AS accepted
FROM screenings s LEFT JOIN cur c USING (movie_id)
"""

FESTIVAL_STATISTICS_SQL = f"""
WITH {_CUR}, {_FESTIVALS},
m AS (SELECT movie_id, festival.festival_id AS festival_id, budget FROM cur)
SELECT f.festival_id, f.festival_name,
       (SELECT COUNT(*) FROM m WHERE m.festival_id = f.festival_id) AS movies,
       (SELECT COUNT(DISTINCT s.screening_id) FROM screenings s JOIN m USING (movie_id)
         WHERE m.festival_id = f.festival_id) AS screenings,
       (SELECT CAST(SUM(s.tickets_sold) AS BIGINT) FROM screenings s JOIN m USING (movie_id)
         WHERE m.festival_id = f.festival_id) AS tickets,
       (SELECT CAST(SUM(s.ticket_price * s.tickets_sold) AS DECIMAL(18,2)) FROM screenings s JOIN m USING (movie_id)
         WHERE m.festival_id = f.festival_id) AS revenue,
       (SELECT CASE WHEN COUNT(budget) = 0 THEN NULL
               ELSE {half_up_div('SUM(budget)', 'COUNT(budget)')} END FROM m WHERE m.festival_id = f.festival_id) AS avg_budget
FROM fest f
"""

MOVIE_LISTING_SQL = f"""
WITH {_CUR}
SELECT movie_id, title, release_year, budget, revenue, {_ROI} AS roi, festival.festival_name AS festival_name,
       director_name
FROM cur ORDER BY release_year DESC NULLS LAST, movie_id
"""

MOVIE_DETAILS_SQL = f"""
WITH {_CUR}
SELECT movie_id, title, {_ROI} AS roi, festival.festival_name AS festival_name, director_name,
       (SELECT COUNT(DISTINCT screening_id) FROM screenings s WHERE s.movie_id = cur.movie_id) AS screenings
FROM cur
"""

MOVIE_DOSSIERS_SQL = f"""
WITH {_CUR}
SELECT movie_id, title, {_ROI} AS roi,
       COALESCE((SELECT list(struct_pack(screening_id := s.screening_id, venue_name := s.venue.venue_name,
                                         screening_date := s.screening_date, screening_time := s.screening_time,
                                         tickets_sold := s.tickets_sold,
                                         revenue := CAST(s.ticket_price * s.tickets_sold AS DECIMAL(18,2)))
                             ORDER BY s.screening_date NULLS FIRST, s.screening_time NULLS FIRST,
                                      s.screening_id NULLS FIRST)
                 FROM screenings s WHERE s.movie_id = cur.movie_id), []) AS screenings
FROM cur
"""


# ---------------------------------------------------------------- venue bookings

def screening_times(screenings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Start and end (UTC) of every screening at a known venue whose date, time and length can be read."""
    minutes = current_movies(revisions).filter(F.col("duration") >= 1).select("movie_id", "duration")
    part = lambda i: F.regexp_extract("screening_time", r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$", i).try_cast("long")
    start = F.unix_date("screening_date") * F.lit(86400).cast("long") + part(1) * 3600 + part(2) * 60 + part(3)
    return (screenings.select("screening_id", "movie_id", F.col("venue.venue_id").alias("venue_id"), start.alias("start"))
            .filter("venue_id is not null and start is not null").join(minutes, "movie_id")
            .select("screening_id", "venue_id", "start", (F.col("start") + F.col("duration") * 60).alias("end")))


def screening_conflicts(screenings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Screenings that overlap others at their venue, with the number of the others.

    Pairs are never listed.  All starts and ends of a venue are put in order of
    time: those that overlap a screening are the ones that start before its end,
    less the ones that end by its start.  Both are running counts, which stay
    parallel for a venue that holds most screenings.
    """
    times = screening_times(screenings, revisions)
    # Ends come before starts at the same second: a screening may begin when another ends.
    moments = times.select("screening_id", "venue_id", "start", "end", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(True).alias("starts")),
        F.struct(F.col("end").alias("at"), F.lit(False).alias("starts")))).alias("m")).select("*", "m.*").drop("m")
    # One sum holds both counts: starts in its upper half, ends in its lower half.
    both = F.when(F.col("starts"), F.lit(1 << 32)).otherwise(F.lit(1))
    counted = running_sum_before(moments, ["venue_id"], ["at", "starts", "screening_id"],
                                 F.floor(F.col("at") / 86400), both, "before")
    ended = F.sum(F.when(F.col("starts"), F.col("before").bitwiseAND(F.lit((1 << 32) - 1))))
    started = F.sum(F.when(~F.col("starts"), F.shiftright("before", 32)))
    return (counted.groupBy("screening_id", "venue_id", "start", "end").agg((started - ended - 1).alias("conflicts"))
            .filter("conflicts > 0")
            .select("screening_id", "venue_id", F.timestamp_seconds("start").alias("starts_at"),
                    F.timestamp_seconds("end").alias("ends_at"), "conflicts"))


SCREENING_CONFLICTS_SQL = """
WITH movie AS (SELECT movie_id, arg_max(struct_pack(d := duration), revision).d AS duration FROM movie_revisions GROUP BY movie_id),
     t AS (SELECT screening_id, venue.venue_id AS venue_id, duration,
                  try_cast(screening_date::VARCHAR || ' ' || screening_time AS TIMESTAMP) AS starts_at
           FROM screenings JOIN movie USING (movie_id)),
     s AS (SELECT screening_id, venue_id, starts_at, starts_at + to_minutes(duration) AS ends_at FROM t
           WHERE duration >= 1 AND venue_id IS NOT NULL AND starts_at IS NOT NULL)
SELECT a.screening_id, a.venue_id, a.starts_at, a.ends_at, count(*) AS conflicts
FROM s a JOIN s b ON a.venue_id = b.venue_id AND a.screening_id <> b.screening_id
                 AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
GROUP BY ALL
"""


def screening_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Double bookings over all screenings."""
    return screening_conflicts(*read_tables(spark, root, "screenings", "movie_revisions"))


# ---------------------------------------------------------------- people

MIN_ACTOR_AGE = 5


def normalize_actors(actors: DataFrame, as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Reject actors born after the current year - 5; raise a debut year to birth + 5.

    ``actors`` has ``birth_year`` and ``debut_year``.  Returns ``(ok, rejects)``.
    """
    too_young = F.col("birth_year") > as_of.year - MIN_ACTOR_AGE
    ok = actors.filter(~F.coalesce(too_young, F.lit(False)))
    earliest = F.col("birth_year") + MIN_ACTOR_AGE
    ok = ok.withColumn("debut_year", F.when(F.col("debut_year") < earliest, earliest)
                       .otherwise(F.col("debut_year")))
    return ok, actors.filter(too_young).withColumn("reason", F.lit("birth year too recent"))


def touch_parents(parents: DataFrame, children: DataFrame, key: str, ts: str = "updated_at",
                  child_ts: str = "created_at") -> DataFrame:
    """Refresh each parent's ``ts`` to its newest child's ``child_ts`` when that is later."""
    newest = children.groupBy(key).agg(F.max(child_ts).alias("_newest"))
    return (parents.join(newest, key, "left")
            .withColumn(ts, F.greatest(F.col(ts), F.col("_newest")))
            .select(*parents.columns))


def recent_audit(audit: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest audit rows (ties: higher record id first); a top-k report."""
    return audit.orderBy(F.col("changed_at").desc(), F.col("record_id").desc()).limit(n)

FESTIVAL_DOSSIERS_SQL = FESTIVAL_STATISTICS_SQL.replace("FROM fest f", """,
       COALESCE((SELECT list(struct_pack(movie_id := m2.movie_id, title := m2.title,
                                         director_name := m2.director_name) ORDER BY m2.movie_id)
                 FROM cur m2 WHERE m2.festival.festival_id = f.festival_id), []) AS movie_list,
       COALESCE((SELECT list(struct_pack(screening_id := s.screening_id, movie_id := s.movie_id,
                                         venue_name := s.venue.venue_name, screening_date := s.screening_date,
                                         screening_time := s.screening_time, tickets_sold := s.tickets_sold)
                             ORDER BY s.screening_date NULLS FIRST, s.screening_time NULLS FIRST, s.screening_id)
                 FROM screenings s JOIN m USING (movie_id) WHERE m.festival_id = f.festival_id), []) AS screening_list
FROM fest f""")
