"""What patients owe, and everything the hospital knows about a person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.money import money, zero
from opsledger.operators.versions import distinct_by
from opsledger.plans.hospital import _CURRENT, _PAYABLE, current_payments, payable
from opsledger.plans.registers import link_patients, of_kind
from opsledger.session import checkpoint_root, scratch_path
from opsledger.sources.sinks import write_json
from opsledger.sources.tables import read_tables

AS_OF = dt.date(2025, 12, 31)
# Columns of the ageing report with their least and most days overdue.
AGES = {"not_due": (None, 0), "days_1_30": (1, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "over_90": (91, None)}


def bill_balances(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """``bills`` with ``remaining``: payable less all current payments, negative when overpaid."""
    paid = current_payments(payments).groupBy("bill_id").agg(F.sum("amount_paid").alias("_paid"))
    return (bills.join(paid, "bill_id", "left")
            .withColumn("remaining", money(payable() - F.coalesce("_paid", zero()))).drop("_paid"))


# ---------------------------------------------------------------- ageing

def receivables_ageing(bills: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per patient with an open or overpaid bill: what is owed, by days overdue, and the credit.

    Bills without a due date are not due.  Credit is not set off against what is
    owed.  Bills of unknown patients form one row.
    """
    overdue = F.coalesce(F.date_diff(F.lit(as_of), "due_date"), F.lit(0))
    owed = F.when(F.col("remaining") > 0, F.col("remaining"))
    total = lambda amount: money(F.coalesce(F.sum(amount), zero()))
    aged = [total(F.when((overdue >= least if least is not None else F.lit(True))
                         & (overdue <= most if most is not None else F.lit(True)), owed)).alias(name)
            for name, (least, most) in AGES.items()]
    late = F.when((F.col("remaining") > 0) & (F.col("due_date") < F.lit(as_of)), F.col("due_date"))
    return (bill_balances(bills, payments).filter("remaining != 0").groupBy("patient_id")
            .agg(*aged, total(owed).alias("owed"),
                 total(F.when(F.col("remaining") < 0, -F.col("remaining"))).alias("credit"), F.min(late).alias("oldest_due")))


_BALANCES = f"""{_CURRENT}, {_PAYABLE},
b AS (SELECT b.*, (pb.payable - COALESCE((SELECT SUM(amount_paid) FROM cur WHERE cur.bill_id = b.bill_id), 0))::DECIMAL(18,2) AS remaining
      FROM patient_bills b JOIN pb USING (bill_id))"""

RECEIVABLES_AGEING_SQL = f"""
WITH {_BALANCES},
d AS (SELECT *, COALESCE(DATE '2025-12-31' - due_date, 0) AS days, greatest(remaining, 0) AS debt FROM b WHERE remaining <> 0)
SELECT patient_id, COALESCE(SUM(debt) FILTER (days <= 0), 0)::DECIMAL(18,2) AS not_due,
       COALESCE(SUM(debt) FILTER (days BETWEEN 1 AND 30), 0)::DECIMAL(18,2) AS days_1_30,
       COALESCE(SUM(debt) FILTER (days BETWEEN 31 AND 60), 0)::DECIMAL(18,2) AS days_31_60,
       COALESCE(SUM(debt) FILTER (days BETWEEN 61 AND 90), 0)::DECIMAL(18,2) AS days_61_90,
       COALESCE(SUM(debt) FILTER (days > 90), 0)::DECIMAL(18,2) AS over_90, SUM(debt)::DECIMAL(18,2) AS owed,
       SUM(greatest(-remaining, 0))::DECIMAL(18,2) AS credit, MIN(due_date) FILTER (days > 0 AND remaining > 0) AS oldest_due
FROM d GROUP BY patient_id
"""

# ---------------------------------------------------------------- files

_TREATMENTS = "array<struct<treatment_id:bigint,treatment_date:date,doctor_name:string,diagnosis:string,status:string>>"
_APPOINTMENTS = "array<struct<appointment_id:bigint,appointment_date:timestamp,doctor_name:string,status:string>>"
_BILLS = "array<struct<bill_id:bigint,created_at:timestamp,total_amount:decimal(18,2),remaining:decimal(18,2)>>"


def patient_files(entries: DataFrame, treatments: DataFrame, bills: DataFrame, payments: DataFrame) -> DataFrame:
    """One file per person with the treatments, appointments and bills of all of the person's registrations.

    Each history is gathered per person on its own, so they do not multiply each
    other.  Lists are in order of time, entries without a time first.
    """
    patients = distinct_by(of_kind(entries, "patient", "patient_id", "name"), "patient_id")
    doctors = distinct_by(of_kind(entries, "doctor", "doctor_id", doctor_name="name"), "doctor_id")
    appointments = distinct_by(of_kind(entries, "appointment", "appointment_id", "patient_id", "doctor_id",
                                       "appointment_date", "status"), "appointment_id")
    checkpoint_root(entries.sparkSession)
    registrations = link_patients(entries).select("patient_id", "person_id").checkpoint()  # read for every history

    def history(rows: DataFrame, name: str, kind: str, time: str, key: str) -> DataFrame:
        fields = T.DataType.fromDDL(kind).elementType.names
        listed = F.sort_array(F.collect_list(F.struct(F.col(time).alias("_time"), F.col(key).alias("_key"), F.struct(*fields).alias("row"))))
        return (rows.join(registrations, "patient_id").groupBy("person_id").agg(listed.alias("_rows"))
                .select("person_id", F.transform("_rows", lambda r: r["row"]).cast(kind).alias(name)))

    people = (registrations.groupBy("person_id").agg(F.sort_array(F.collect_list("patient_id")).alias("patient_ids"))
              .join(patients.withColumnRenamed("patient_id", "person_id"), "person_id"))
    histories = {"treatments": _TREATMENTS, "appointments": _APPOINTMENTS, "bills": _BILLS}
    for found in (history(treatments.join(doctors, "doctor_id", "left"), "treatments", _TREATMENTS, "treatment_date", "treatment_id"),
                  history(appointments.join(doctors, "doctor_id", "left"), "appointments", _APPOINTMENTS, "appointment_date", "appointment_id"),
                  history(bill_balances(bills, payments), "bills", _BILLS, "created_at", "bill_id")):
        people = people.join(found, "person_id", "left")
    return people.select("person_id", "patient_ids", "name",
                         *[F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in histories.items()])


# Over the tables and ``persons`` (patient_id, person_id), the result of linking the registrations.
PATIENT_FILES_SQL = f"""
WITH {_BALANCES},
e AS (SELECT DISTINCT ON (kind, entry_id) * FROM hospital_entries),
doc AS (SELECT entry_id AS doctor_id, name AS doctor_name FROM e WHERE kind = 'doctor'),
t AS (SELECT person_id, list({{'treatment_id': treatment_id, 'treatment_date': treatment_date, 'doctor_name': doctor_name,
                               'diagnosis': diagnosis, 'status': status}} ORDER BY treatment_date NULLS FIRST, treatment_id) AS treatments
      FROM treatments JOIN persons USING (patient_id) LEFT JOIN doc USING (doctor_id) GROUP BY 1),
a AS (SELECT person_id, list({{'appointment_id': entry_id, 'appointment_date': appointment_date, 'doctor_name': doctor_name,
                               'status': status}} ORDER BY appointment_date NULLS FIRST, entry_id) AS appointments
      FROM e JOIN persons USING (patient_id) LEFT JOIN doc USING (doctor_id) WHERE kind = 'appointment' GROUP BY 1),
f AS (SELECT person_id, list({{'bill_id': bill_id, 'created_at': created_at, 'total_amount': total_amount,
                               'remaining': remaining}} ORDER BY created_at NULLS FIRST, bill_id) AS bills
      FROM b JOIN persons USING (patient_id) GROUP BY 1),
p AS (SELECT person_id, list(patient_id ORDER BY patient_id) AS patient_ids FROM persons GROUP BY 1)
SELECT person_id, patient_ids, e.name, COALESCE(treatments, []) AS treatments, COALESCE(appointments, []) AS appointments,
       COALESCE(bills, []) AS bills
FROM p JOIN e ON e.kind = 'patient' AND e.entry_id = person_id
LEFT JOIN t USING (person_id) LEFT JOIN a USING (person_id) LEFT JOIN f USING (person_id)
"""


# ---------------------------------------------------------------- jobs

def receivables_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    return receivables_ageing(*read_tables(spark, root, "patient_bills", "bill_payments"))


def patient_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the files of all persons as JSON into a fresh folder and return them."""
    staged = scratch_path(spark, "patient-files-staged")
    patient_files(*read_tables(spark, root, "hospital_entries", "treatments", "patient_bills", "bill_payments")).write.parquet(staged)
    files = spark.read.parquet(staged)
    write_json(files, scratch_path(spark, "patient-files"))
    return files
