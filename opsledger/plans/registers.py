"""Reports over the hospital's register and the people of the film circuit.

Both registers are one table of entries of several kinds; an entry is known by
its kind and ``entry_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.functions.calendar import utc_date
from opsledger.functions.money import money, ratio_cents, zero
from opsledger.functions.text import insensitive_key, strip
from opsledger.operators.graph import connected_components
from opsledger.operators.versions import distinct_by
from opsledger.plans.film import audit_budget_changes, current_movies, normalize_actors, touch_parents
from opsledger.session import checkpoint_root
from opsledger.sources.tables import read_tables


def of_kind(entries: DataFrame, kind: str, key: str, *columns: str, **renamed: str) -> DataFrame:
    """Entries of one kind: their id as ``key``, ``columns``, and ``new=old`` columns."""
    return entries.filter(F.col("kind") == kind).select(
        F.col("entry_id").alias(key), *columns, *[F.col(old).alias(new) for new, old in renamed.items()])


# ---------------------------------------------------------------- hospital

def policy_usage(entries: DataFrame, bills: DataFrame) -> DataFrame:
    """Per policy, used or not: insured patients, their bills, the amount covered and what is left of the limit.

    ``lapsed_bills`` are those created after the policy's last valid day.  Bills
    are summed per policy and day before they meet the policy, so one that
    insures a large share of all patients costs no more than any other.
    """
    policies = of_kind(entries, "policy", "insurance_id", "coverage_limit", "valid_till")
    patients = of_kind(entries, "patient", "patient_id", "insurance_id").filter("insurance_id is not null")
    insured = patients.groupBy("insurance_id").agg(F.count(F.lit(1)).alias("patients"))
    daily = (bills.select("patient_id", "insurance_covered", utc_date("created_at").alias("day"))
             .join(patients, "patient_id").groupBy("insurance_id", "day")
             .agg(F.count(F.lit(1)).alias("bills"), F.sum("insurance_covered").alias("covered")))
    used = (daily.join(policies.select("insurance_id", "valid_till"), "insurance_id").groupBy("insurance_id")
            .agg(F.sum("bills").alias("bills"), F.sum("covered").alias("covered"),
                 F.sum(F.when(F.col("day") > F.col("valid_till"), F.col("bills"))).alias("lapsed_bills")))
    covered = money(F.coalesce("covered", zero()))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (policies.join(insured, "insurance_id", "left").join(used, "insurance_id", "left")
            .select("insurance_id", count("patients"), count("bills"), covered.alias("covered"),
                    money(F.col("coverage_limit") - covered).alias("remaining"), count("lapsed_bills")))


def lookup_directories(entries: DataFrame, treatments: DataFrame) -> DataFrame:
    """Doctors, patients and policies by name; appointments and treatments newest first.

    One table for all five; ``directory`` tells them apart and columns that a
    directory lacks are null.  Unknown references give null and remove no row.
    """
    specialties = of_kind(entries, "specialization", "specialization_id", specialization="name")
    departments = of_kind(entries, "department", "department_id", department="name")
    companies = of_kind(entries, "company", "company_id", insurer="name")
    policies = (of_kind(entries, "policy", "insurance_id", "company_id", "policy_number")
                .join(companies, "company_id", "left").drop("company_id"))
    doctor_names = entries.filter("kind = 'doctor'").select(
        F.col("entry_id").alias("doctor_id"), strip("name").alias("doctor"))
    patient_names = entries.filter("kind = 'patient'").select(
        F.col("entry_id").alias("patient_id"), strip("name").alias("patient"))
    doctors = (of_kind(entries, "doctor", "id", "name", "specialization_id", "department_id")
               .join(specialties, "specialization_id", "left").join(departments, "department_id", "left")
               .select(F.lit("doctors").alias("directory"), "id", strip("name").alias("name"), "specialization",
                       "department"))
    patients = (of_kind(entries, "patient", "id", "name", "insurance_id").join(policies, "insurance_id", "left")
                .select(F.lit("patients").alias("directory"), "id", strip("name").alias("name"), "policy_number",
                        "insurer"))
    insurance = policies.select(F.lit("policies").alias("directory"), F.col("insurance_id").alias("id"),
                                F.col("insurer").alias("name"), "policy_number", "insurer")

    def visits(name: str, rows: DataFrame) -> DataFrame:
        return (rows.join(doctor_names, "doctor_id", "left").join(patient_names, "patient_id", "left")
                .select(F.lit(name).alias("directory"), "id", "doctor", "patient", "at", "status"))

    appointments = visits("appointments", of_kind(entries, "appointment", "id", "doctor_id", "patient_id", "status",
                                                  at="appointment_date"))
    treated = visits("treatments", treatments.select(
        F.col("treatment_id").alias("id"), "doctor_id", "patient_id", "status", F.col("recorded_at").alias("at")))
    every = doctors
    for directory in (patients, insurance, appointments, treated):
        every = every.unionByName(directory, allowMissingColumns=True)
    return every.orderBy("directory", F.col("at").desc_nulls_last(), insensitive_key("name"), "id")


def link_patients(entries: DataFrame) -> DataFrame:
    """Registrations of the same person: equal names with an equal phone number or e-mail, also through other records.

    Records that share a name and a phone number (or e-mail) are each linked to
    the first of them, so a number that very many records share costs one link
    per record.  ``person_id`` is the person's lowest patient id.
    """
    patients = distinct_by(of_kind(entries, "patient", "patient_id", "name", "contact", "email"), "patient_id")
    value = lambda c: F.nullif(c, F.lit(""))
    compared = patients.select("patient_id", value(F.lower(strip("name"))).alias("name"),
                               value(F.regexp_replace("contact", "[^0-9]", "")).alias("contact"),
                               value(F.lower(strip("email"))).alias("email"))
    links = None
    for shared in ("contact", "email"):
        known = compared.select("name", shared, "patient_id").dropna()
        first = known.groupBy("name", shared).agg(F.min("patient_id").alias("first"))
        found = known.join(first, ["name", shared]).filter("patient_id != first").select(
            F.explode(F.array(F.struct(F.col("patient_id").alias("src"), F.col("first").alias("dst")),
                              F.struct(F.col("first").alias("src"), F.col("patient_id").alias("dst")))).alias("arc")).select("arc.*")
        links = found if links is None else links.unionByName(found)
    checkpoint_root(entries.sparkSession)
    links = links.distinct().checkpoint()
    linked = connected_components(links.select(F.col("src").alias("v")).distinct(), links)
    people = linked.groupBy("label").agg(F.count(F.lit(1)).alias("records"))
    return (patients.select("patient_id").join(linked.join(people, "label").withColumnRenamed("v", "patient_id"), "patient_id", "left")
            .select("patient_id", F.coalesce("label", "patient_id").alias("person_id"),
                    F.coalesce("records", F.lit(1)).cast("long").alias("records")))


# ---------------------------------------------------------------- film people

def _titles(revisions: DataFrame) -> DataFrame:
    """Current title of every movie."""
    return revisions.groupBy("movie_id").agg(F.max_by("title", "revision").alias("title"))


def cast_lists(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """The cast of every movie in billing order: leads first, then the better paid; unknown parents drop out."""
    castings = of_kind(entries, "casting", "casting_id", "movie_id", "actor_id", "role", "is_lead", "salary")
    order = Window.partitionBy("movie_id").orderBy(
        F.col("is_lead").desc_nulls_last(), F.col("salary").desc_nulls_last(), "casting_id")
    return (castings.join(of_kind(entries, "actor", "actor_id", actor_name="name"), "actor_id")
            .join(_titles(revisions), "movie_id").withColumn("billing", F.row_number().over(order))
            .select("casting_id", "movie_id", "title", "actor_id", "actor_name", "role", "is_lead", "salary", "billing"))


def admitted_actors(entries: DataFrame) -> DataFrame:
    """Actors that pass the rules for birth and debut, each touched when one of its castings was written later."""
    actors = of_kind(entries, "actor", "actor_id", "name", "gender", "nationality", "birth_year", "debut_year", "written_at")
    castings = of_kind(entries, "casting", "casting_id", "actor_id", "written_at")
    return touch_parents(normalize_actors(actors)[0], castings, "actor_id", "written_at", "written_at")


def actor_statistics(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per admitted actor, cast or not: distinct movies, lead roles, average and total pay, first and latest year.

    Castings are summed per actor before they meet the actors.
    """
    years = current_movies(revisions).select("movie_id", "release_year")
    roles = (of_kind(entries, "casting", "casting_id", "movie_id", "actor_id", "is_lead", "salary").join(years, "movie_id", "left")
             .groupBy("actor_id").agg(F.count_distinct("movie_id").alias("movies"), F.count_if("is_lead").alias("lead_roles"),
                                      ratio_cents(F.sum("salary"), F.count("salary")).alias("average_salary"),
                                      money(F.sum("salary")).alias("total_salary"), F.min("release_year").alias("first_year"),
                                      F.max("release_year").alias("latest_year")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (admitted_actors(entries).join(roles, "actor_id", "left")
            .select("actor_id", strip("name").alias("name"), "gender", "nationality", "debut_year", count("movies"), count("lead_roles"),
                    "average_salary", "total_salary", "first_year", "latest_year", F.col("written_at").alias("updated_at")))


ACTOR_STATISTICS_SQL = """
WITH movie AS (SELECT movie_id, arg_max(struct_pack(y := release_year), revision).y AS y FROM movie_revisions GROUP BY movie_id),
     c AS (SELECT f.*, y FROM film_entries f LEFT JOIN movie USING (movie_id) WHERE kind = 'casting')
SELECT a.entry_id AS actor_id, regexp_replace(a.name, '^\\s+|\\s+$', '', 'g') AS name, a.gender, a.nationality,
       CASE WHEN a.debut_year < a.birth_year + 5 THEN a.birth_year + 5 ELSE a.debut_year END AS debut_year,
       count(DISTINCT c.movie_id) AS movies, count(*) FILTER (c.is_lead) AS lead_roles,
       CAST(round(sum(c.salary)::DECIMAL(30, 10) / count(c.salary), 2) AS DECIMAL(18, 2)) AS average_salary,
       sum(c.salary)::DECIMAL(18, 2) AS total_salary, min(c.y) AS first_year, max(c.y) AS latest_year,
       greatest(any_value(a.written_at), max(c.written_at)) AS updated_at
FROM film_entries a LEFT JOIN c ON c.actor_id = a.entry_id
WHERE a.kind = 'actor' AND coalesce(a.birth_year, 0) <= 2020
GROUP BY a.entry_id, a.name, a.gender, a.nationality, a.debut_year, a.birth_year
"""


def film_dashboard(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row: movies, awards, festivals, admitted actors, and rows of the audit log.

    The log has a row for every new movie, casting and award, and one for each large change of a budget.
    """
    seen = revisions.agg(F.count_distinct("movie_id").alias("movies"), F.count_distinct("festival.festival_id").alias("festivals"))
    kinds = entries.agg(F.count_if(F.col("kind") == "award").alias("awards"), F.count_if(F.col("kind") == "casting").alias("castings"))
    actors = normalize_actors(of_kind(entries, "actor", "actor_id", "birth_year", "debut_year"))[0].agg(F.count(F.lit(1)).alias("actors"))
    changes = audit_budget_changes(revisions).agg(F.count(F.lit(1)).alias("changes"))
    return seen.crossJoin(kinds).crossJoin(actors).crossJoin(changes).select(
        "movies", "awards", "festivals", "actors", (F.col("movies") + F.col("castings") + F.col("awards") + F.col("changes")).alias("system_events"))


FILM_DASHBOARD_SQL = """
WITH r AS (SELECT *, lag(budget) OVER (PARTITION BY movie_id ORDER BY revision) AS old FROM movie_revisions),
     m AS (SELECT count(DISTINCT movie_id) AS movies, count(DISTINCT festival.festival_id) AS festivals,
                  count(*) FILTER (abs(budget - old) > old * 0.5) AS changes FROM r),
     e AS (SELECT count(*) FILTER (kind = 'award') AS awards, count(*) FILTER (kind = 'casting') AS castings,
                  count(*) FILTER (kind = 'actor' AND coalesce(birth_year, 0) <= 2020) AS actors FROM film_entries)
SELECT movies, awards, festivals, actors, movies + castings + awards + changes AS system_events FROM m, e
"""


def award_winners(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every award with its movie, director, actor and festival, newest first; unknown parents are null."""
    awards = of_kind(entries, "award", "award_id", "category", "year", "prize_money", "movie_id", "actor_id",
                     "director_id", "festival_id", award_name="name")
    directors = revisions.groupBy("director_id").agg(
        F.min_by("director_name", F.struct("movie_id", "revision")).alias("director_name"))
    festivals = revisions.groupBy(F.col("festival.festival_id").alias("festival_id")).agg(
        F.first("festival.festival_name").alias("festival_name"), F.first("festival.location").alias("festival_location"))
    return (awards.join(_titles(revisions).withColumnRenamed("title", "movie_title"), "movie_id", "left")
            .join(directors, "director_id", "left")
            .join(of_kind(entries, "actor", "actor_id", actor_name="name"), "actor_id", "left")
            .join(festivals, "festival_id", "left")
            .select("award_id", "award_name", "category", "year", "prize_money", "movie_title", "director_name",
                    "actor_name", "festival_name", "festival_location")
            .orderBy(F.col("year").desc_nulls_last(), F.col("award_name").asc_nulls_last(), "award_id"))


def policy_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return policy_usage(*read_tables(spark, root, "hospital_entries", "patient_bills"))


def lookup_directories_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_directories(*read_tables(spark, root, "hospital_entries", "treatments"))


def cast_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_lists(*read_tables(spark, root, "film_entries", "movie_revisions"))


def award_winners_job(spark: SparkSession, root: str) -> DataFrame:
    return award_winners(*read_tables(spark, root, "film_entries", "movie_revisions"))


# ---------------------------------------------------------------- DuckDB cross-checks

POLICY_USAGE_SQL = """
WITH policy AS (SELECT * FROM hospital_entries WHERE kind = 'policy'),
patient AS (SELECT * FROM hospital_entries WHERE kind = 'patient')
SELECT p.entry_id AS insurance_id,
       (SELECT COUNT(*) FROM patient t WHERE t.insurance_id = p.entry_id) AS patients,
       COUNT(b.bill_id) AS bills,
       CAST(COALESCE(SUM(b.insurance_covered), 0) AS DECIMAL(18,2)) AS covered,
       CAST(p.coverage_limit - COALESCE(SUM(b.insurance_covered), 0) AS DECIMAL(18,2)) AS remaining,
       COUNT(*) FILTER (WHERE CAST(b.created_at AS DATE) > p.valid_till) AS lapsed_bills
FROM policy p LEFT JOIN patient t ON t.insurance_id = p.entry_id LEFT JOIN patient_bills b ON b.patient_id = t.entry_id
GROUP BY p.entry_id, p.coverage_limit, p.valid_till
"""

_TITLES = "t AS (SELECT movie_id, title FROM movie_revisions QUALIFY ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY revision DESC) = 1)"

CAST_LISTS_SQL = f"""
WITH {_TITLES}
SELECT c.entry_id AS casting_id, c.movie_id, t.title, c.actor_id, a.name AS actor_name, c.role, c.is_lead, c.salary,
       ROW_NUMBER() OVER (PARTITION BY c.movie_id ORDER BY c.is_lead DESC NULLS LAST, c.salary DESC NULLS LAST,
                          c.entry_id) AS billing
FROM film_entries c JOIN t USING (movie_id) JOIN film_entries a ON a.kind = 'actor' AND a.entry_id = c.actor_id
WHERE c.kind = 'casting'
"""

AWARD_WINNERS_SQL = f"""
WITH {_TITLES},
d AS (SELECT director_id, director_name FROM movie_revisions
      QUALIFY ROW_NUMBER() OVER (PARTITION BY director_id ORDER BY movie_id, revision) = 1),
f AS (SELECT DISTINCT festival.festival_id AS id, festival.festival_name AS name, festival.location AS location
      FROM movie_revisions WHERE festival IS NOT NULL)
SELECT w.entry_id AS award_id, w.name AS award_name, w.category, w.year, w.prize_money, t.title AS movie_title,
       d.director_name, a.name AS actor_name, f.name AS festival_name, f.location AS festival_location
FROM film_entries w LEFT JOIN t USING (movie_id) LEFT JOIN d ON d.director_id = w.director_id
LEFT JOIN film_entries a ON a.kind = 'actor' AND a.entry_id = w.actor_id LEFT JOIN f ON f.id = w.festival_id
WHERE w.kind = 'award'
"""


def link_patients_job(spark: SparkSession, root: str) -> DataFrame:
    """Persons behind all patient registrations."""
    return link_patients(read_tables(spark, root, "hospital_entries")[0])


def actor_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """Roles, pay and active years of every actor."""
    return actor_statistics(*read_tables(spark, root, "film_entries", "movie_revisions"))


def film_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts for the start page of the film circuit."""
    return film_dashboard(*read_tables(spark, root, "film_entries", "movie_revisions"))
