"""Hospital billing: payable amounts, payment admission, statuses and summaries.

Bills store no payable amount or status.  Payments arrive in ``recorded_at``
order; a payment re-recorded later under the same ``payment_id`` is a
correction whose latest version is current.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.money import money, ratio_cents, zero
from opsledger.functions.status import opening_payment_status, paid_status
from opsledger.operators.folds import admit_within_cap
from opsledger.operators.keys import append_new, with_defaults
from opsledger.operators.versions import latest_by
from opsledger.plans.sqltext import half_up_div
from opsledger.session import scratch_path
from opsledger.sources.tables import SCHEMAS, read_table


# ---------------------------------------------------------------- bills and payments

def payable() -> Column:
    """Total of a bill less its insurance cover."""
    return money(F.col("total_amount") - F.coalesce(F.col("insurance_covered"), zero()))


def patient_payable(bills: DataFrame) -> DataFrame:
    """Payable (total - cover, may be negative) and opening status of every bill."""
    cover = F.coalesce(F.col("insurance_covered"), zero())
    return bills.select(
        "bill_id", "total_amount", money(cover).alias("insurance_covered"),
        payable().alias("patient_payable"),
        opening_payment_status(F.col("total_amount"), cover).alias("payment_status"))


def current_payments(payments: DataFrame) -> DataFrame:
    """The latest recorded version of every payment (exact repeats count once)."""
    return latest_by(payments, ["payment_id"], ["recorded_at"])


def _paid_per_bill(payments: DataFrame, name: str) -> DataFrame:
    return payments.groupBy("bill_id").agg(
        F.sum("amount_paid").alias(name), F.count(F.lit(1)).alias(f"{name}_n"))


def payment_status(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Status of every bill after all current payments, none admitted or rejected."""
    paid = _paid_per_bill(current_payments(payments), "_paid")
    b = patient_payable(bills).join(paid, "bill_id", "left")
    total = money(F.coalesce("_paid", zero()))
    return b.select("bill_id", total.alias("paid"),
                    F.when(F.col("_paid_n").isNotNull(),
                           paid_status(total, F.col("patient_payable"), F.col("payment_status")))
                     .otherwise(F.col("payment_status")).alias("payment_status"))


def admit_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Accept or reject each current payment so a bill is never paid beyond its payable.

    Per bill in (recorded_at, payment_id) order the first payment is always
    accepted; a later one is rejected when accepted-so-far + amount > payable.
    Rejected amounts never count afterwards.  Payments of unknown bills and
    NULL amounts are accepted (a NULL amount counts 0).
    """
    return admit_in_order(current_payments(payments), bills).select(
        "payment_id", "bill_id", "amount_paid", "accepted", "recorded_at", "payment_date",
        "payment_method", "transaction_id")


def admit_in_order(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Add ``accepted`` to payments that each occur once."""
    payable = patient_payable(bills).select("bill_id", "patient_payable")
    return admit_within_cap(payments.join(payable, "bill_id", "left"), "bill_id", ["recorded_at", "payment_id"],
                            "amount_paid", "patient_payable").drop("patient_payable")


def settle_bill_payments(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Per bill: payable, accepted total, rejected count and resulting status."""
    return _settle(bills, admit_payments(payments, bills))


def _settle(bills: DataFrame, decided: DataFrame) -> DataFrame:
    sums = decided.groupBy("bill_id").agg(
        F.sum(F.when(F.col("accepted"), F.col("amount_paid"))).alias("_paid"),
        F.count_if(F.col("accepted")).alias("_accepted"),
        F.count_if(~F.col("accepted")).alias("_rejected"))
    b = patient_payable(bills).join(sums, "bill_id", "left")
    paid = money(F.coalesce("_paid", zero()))
    status = F.when(F.coalesce("_accepted", F.lit(0)) > 0,
                    paid_status(paid, F.col("patient_payable"), F.col("payment_status"))
                    ).otherwise(F.col("payment_status"))
    return b.select("bill_id", F.col("patient_payable").alias("payable"), paid.alias("paid"),
                    F.coalesce("_rejected", F.lit(0)).cast("long").alias("rejected"),
                    status.alias("payment_status"))


def run_settlement(spark: SparkSession, bills_path: str, payments_path: str, out_root: str) -> dict[str, str]:
    """Hospital billing run: read with declared schemas, admit payments, write every table.

    Accepted payments, a quarantine of rejected and orphan payments with their
    reason, and the bills with payable, paid amount and status.  The payment
    decisions are written once and the bill table is derived from that copy.
    """
    paths = {n: os.path.join(out_root, n) for n in ("decisions", "payments", "payments_quarantine", "bills")}
    bills = spark.read.schema(SCHEMAS["patient_bills"]).parquet(bills_path)
    payments = spark.read.schema(SCHEMAS["bill_payments"]).parquet(payments_path)
    known = bills.select("bill_id", F.lit(True).alias("_known"))
    (admit_payments(payments, bills).join(known, "bill_id", "left")
     .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown bill"))
                 .when(~F.col("accepted"), F.lit("exceeds payable")))
     .drop("_known").write.mode("overwrite").parquet(paths["decisions"]))
    decided = spark.read.parquet(paths["decisions"])
    decided.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(paths["payments"])
    decided.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(paths["payments_quarantine"])
    settled = _settle(bills, decided)
    (bills.join(settled, "bill_id").write.mode("overwrite").parquet(paths["bills"]))
    return paths


def restate_payments(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills touched by payment corrections, with paid amount and status before and after.

    A correction is a payment with more than one recorded version.  Before uses
    the earliest version of every payment, after the latest; unlike admission
    status, a bill may fall back to ``Unpaid``.
    """
    versions = payments.groupBy("payment_id").agg(
        F.min_by(F.struct("bill_id", "amount_paid"), "recorded_at").alias("first"),
        F.max_by(F.struct("bill_id", "amount_paid"), "recorded_at").alias("last"),
        (F.min("recorded_at") < F.max("recorded_at")).alias("corrected"),
        F.collect_set("bill_id").alias("bills"))  # as many as the payment has versions at most
    amount_in = lambda version, bill: F.when(version["bill_id"] == bill, version["amount_paid"])
    per_bill = versions.select("first", "last", "corrected", F.explode("bills").alias("bill_id")).groupBy("bill_id").agg(
        F.sum(amount_in(F.col("first"), F.col("bill_id"))).alias("_before"),
        F.sum(amount_in(F.col("last"), F.col("bill_id"))).alias("_after"),
        F.bool_or("corrected").alias("touched"))
    joined = per_bill.filter("touched").join(patient_payable(bills).select("bill_id", "patient_payable"), "bill_id")
    pb, pa = money(F.coalesce("_before", zero())), money(F.coalesce("_after", zero()))
    return joined.select("bill_id", pb.alias("paid_before"), pa.alias("paid_after"),
                         paid_status(pb, F.col("patient_payable"), "Unpaid").alias("status_before"),
                         paid_status(pa, F.col("patient_payable"), "Unpaid").alias("status_after"))


def billing_summary(bills: DataFrame, payments: DataFrame, treatments: DataFrame) -> DataFrame:
    """Per bill: patient, treatment, doctor, paid so far and remaining; newest first.

    Payments are summed once per bill and joined, instead of the two identical
    correlated subqueries a row-at-a-time report would run.
    """
    paid = _paid_per_bill(current_payments(payments), "_paid")
    doctor = treatments.select("treatment_id", "doctor_id")
    b = (bills.withColumn("patient_payable", payable())
              .join(paid, "bill_id", "left")
              .join(doctor, "treatment_id", "left"))
    amount = money(F.coalesce("_paid", zero()))
    return (b.select("bill_id", "patient_id", "treatment_id", "doctor_id", "total_amount",
                     "patient_payable", amount.alias("amount_paid"),
                     money(F.col("patient_payable") - amount).alias("remaining"), "created_at")
             .orderBy(F.col("created_at").desc(), F.col("bill_id").desc()))


def bill_payments_report(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Current payments of existing bills with the bill's total and payable; newest first."""
    payable = patient_payable(bills).select("bill_id", "total_amount", "patient_payable")
    return (current_payments(payments).join(payable, "bill_id")
            .select("payment_id", "bill_id", "amount_paid", "payment_date", "payment_method",
                    "total_amount", "patient_payable")
            .orderBy(F.col("payment_date").desc(), F.col("payment_id").desc()))


def load_bill_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Current version per payment with a load status: loaded, or quarantined with a reason."""
    known = bills.select("bill_id", F.lit(True).alias("_known"))
    cur = latest_by(payments, ["payment_id"], ["recorded_at"], versions="versions").join(known, "bill_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown bill"))
               .when(F.col("amount_paid").isNull(), F.lit("null amount"))
               .when(F.col("amount_paid") < 0, F.lit("negative amount")))
    return cur.select("payment_id", "bill_id", "amount_paid", "payment_date", "payment_method",
                      "transaction_id", "recorded_at",
                      F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
                      reason.alias("reason"), "versions")


def write_bill_payment_load(payments: DataFrame, bills: DataFrame, out_root: str) -> dict[str, str]:
    """Write loaded payments and quarantined rows; a rerun overwrites them with the same rows."""
    paths = {"loaded": os.path.join(out_root, "payments"),
             "quarantined": os.path.join(out_root, "payments_quarantine")}
    staged = load_bill_payments(payments, bills)
    staged.filter(F.col("status") == "loaded").drop("status", "reason") \
          .write.mode("overwrite").parquet(paths["loaded"])
    staged.filter(F.col("status") == "quarantined") \
          .write.mode("overwrite").parquet(paths["quarantined"])
    return paths


# ---------------------------------------------------------------- treatments

def treatment_defaults(new: DataFrame) -> DataFrame:
    """Fill insert defaults: status ``Ongoing``, empty optional texts become NULL."""
    return with_defaults(new, {"status": "Ongoing"},
                         empty_as_null=["diagnosis", "description", "medicine_prescribed"])


def append_treatments(spark: SparkSession, new: DataFrame, table_path: str) -> int:
    """Append unseen treatments (defaults filled) to the treatment table; returns rows added."""
    return append_new(spark, treatment_defaults(new), table_path, ["treatment_id"], ["recorded_at"],
                      SCHEMAS["treatments"])


def doctor_performance(treatments: DataFrame, bills: DataFrame) -> DataFrame:
    """Per doctor: treatments, distinct treated patients, mean bill over their treatments.

    Each child is aggregated on its own before the join, so a doctor's bills are
    not multiplied by their treatment count.
    """
    t = treatments.filter(F.col("doctor_id").isNotNull())
    counts = t.groupBy("doctor_id").agg(
        F.count("treatment_id").alias("treatments"),
        F.count_distinct("patient_id").alias("patients"))
    billed = (bills.select("treatment_id", "total_amount")
              .join(t.select("treatment_id", "doctor_id"), "treatment_id")
              .groupBy("doctor_id").agg(F.sum("total_amount").alias("_sum"),
                                         F.count(F.lit(1)).alias("_n")))
    return (counts.join(billed, "doctor_id", "left")
            .select("doctor_id", "treatments", "patients",
                    F.coalesce(ratio_cents(F.col("_sum"), F.col("_n")), zero()).alias("avg_bill"))
            .orderBy(F.col("treatments").desc(), "doctor_id"))


def patient_treatment_summary(treatments: DataFrame, bills: DataFrame) -> DataFrame:
    """Per patient: treatments, billed total (true and as a fan-out join inflates it), last bill.

    The inflated figure, billed total * max(1, treatments), is what a report
    joining bills and treatments side by side returns; it is computed from the
    two pre-aggregates instead of materialising the fan-out.
    """
    t = (treatments.filter(F.col("patient_id").isNotNull())
         .groupBy("patient_id").agg(F.count("treatment_id").alias("treatments")))
    b = (bills.filter(F.col("patient_id").isNotNull())
         .groupBy("patient_id").agg(F.sum("total_amount").alias("_billed"),
                                     F.max("created_at").alias("last_bill_at")))
    billed = money(F.coalesce("_billed", zero()))
    n = F.coalesce("treatments", F.lit(0)).cast("long")
    return (t.join(b, "patient_id", "full")
            .select("patient_id", n.alias("treatments"), billed.alias("billed_total"),
                    money(billed * F.greatest(F.lit(1), n)).alias("inflated_total"), "last_bill_at")
            .orderBy(F.col("inflated_total").desc(), "patient_id"))


# ---------------------------------------------------------------- jobs

def _read(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def patient_payable_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_payable(read_table(spark, root, "patient_bills"))


def payment_status_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_status(*_read(spark, root, "patient_bills", "bill_payments"))


def admit_payments_job(spark: SparkSession, root: str) -> DataFrame:
    payments, bills = _read(spark, root, "bill_payments", "patient_bills")
    return admit_payments(payments, bills).select("payment_id", "bill_id", "amount_paid", "accepted")


def settle_bill_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the billing settlement into a fresh folder and return the bills it wrote."""
    paths = run_settlement(spark, os.path.join(root, "patient_bills.parquet"),
                           os.path.join(root, "bill_payments.parquet"), scratch_path(spark, "settlement"))
    return spark.read.parquet(paths["bills"]).select("bill_id", "payable", "paid", "rejected", "payment_status")


def restate_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return restate_payments(*_read(spark, root, "patient_bills", "bill_payments"))


def billing_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_summary(*_read(spark, root, "patient_bills", "bill_payments", "treatments"))


def bill_payments_report_job(spark: SparkSession, root: str) -> DataFrame:
    return bill_payments_report(*_read(spark, root, "bill_payments", "patient_bills"))


def load_bill_payments_job(spark: SparkSession, root: str) -> DataFrame:
    payments, bills = _read(spark, root, "bill_payments", "patient_bills")
    out = scratch_path(spark, "payment-load")
    write_bill_payment_load(payments, bills, out)
    loaded = spark.read.parquet(os.path.join(out, "payments")).select(
        "payment_id", "bill_id", F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason"),
        "versions")
    quarantined = spark.read.parquet(os.path.join(out, "payments_quarantine")).select(
        "payment_id", "bill_id", "status", "reason", "versions")
    return loaded.unionByName(quarantined)


def admit_treatments_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the treatments to an empty table twice; the second run adds nothing."""
    treatments = read_table(spark, root, "treatments")
    table = scratch_path(spark, "treatments")
    append_treatments(spark, treatments, table)
    append_treatments(spark, treatments, table)
    return spark.read.schema(SCHEMAS["treatments"]).parquet(table).select(
        "treatment_id", "patient_id", "doctor_id", "treatment_date", "diagnosis", "status")


def doctor_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return doctor_performance(*_read(spark, root, "treatments", "patient_bills"))


def patient_treatment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_treatment_summary(*_read(spark, root, "treatments", "patient_bills"))


# ---------------------------------------------------------------- DuckDB cross-checks

_CURRENT = """cur AS (SELECT * FROM bill_payments
       QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY recorded_at DESC) = 1)"""
_PAYABLE = """pb AS (SELECT bill_id, total_amount, COALESCE(insurance_covered, 0) AS cover,
              total_amount - COALESCE(insurance_covered, 0) AS payable,
              CASE WHEN COALESCE(insurance_covered, 0) >= total_amount THEN 'Paid'
                   WHEN COALESCE(insurance_covered, 0) > 0 THEN 'Partial' ELSE 'Unpaid' END AS opening
       FROM patient_bills)"""

PATIENT_PAYABLE_SQL = f"""
WITH {_PAYABLE}
SELECT bill_id, total_amount, CAST(cover AS DECIMAL(18,2)) AS insurance_covered,
       CAST(payable AS DECIMAL(18,2)) AS patient_payable, opening AS payment_status FROM pb
"""

PAYMENT_STATUS_SQL = f"""
WITH {_CURRENT}, {_PAYABLE},
s AS (SELECT bill_id, SUM(amount_paid) AS paid, COUNT(*) AS n FROM cur GROUP BY bill_id)
SELECT pb.bill_id, CAST(COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS paid,
       CASE WHEN s.n IS NULL THEN pb.opening
            WHEN COALESCE(s.paid, 0) >= pb.payable THEN 'Paid'
            WHEN COALESCE(s.paid, 0) > 0 THEN 'Partial' ELSE pb.opening END AS payment_status
FROM pb LEFT JOIN s USING (bill_id)
"""

_WALK = f"""{_CURRENT}, {_PAYABLE},
seq AS (SELECT cur.payment_id, cur.bill_id, cur.amount_paid, pb.payable,
               row_number() OVER (PARTITION BY cur.bill_id ORDER BY cur.recorded_at, cur.payment_id) AS rn
        FROM cur LEFT JOIN pb USING (bill_id)),
walk AS (
  SELECT bill_id, rn, payment_id, TRUE AS accepted, CAST(COALESCE(amount_paid, 0) AS DECIMAL(30,2)) AS acc
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.bill_id, s.rn, s.payment_id,
         (s.payable IS NULL OR s.amount_paid IS NULL OR w.acc + s.amount_paid <= s.payable),
         CAST(CASE WHEN s.payable IS NULL OR s.amount_paid IS NULL OR w.acc + s.amount_paid <= s.payable
                   THEN w.acc + COALESCE(s.amount_paid, 0) ELSE w.acc END AS DECIMAL(30,2))
  FROM walk w JOIN seq s ON s.bill_id IS NOT DISTINCT FROM w.bill_id AND s.rn = w.rn + 1)"""

ADMIT_PAYMENTS_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT cur.payment_id, cur.bill_id, cur.amount_paid, walk.accepted
FROM cur JOIN walk USING (payment_id)
"""

SETTLE_BILL_PAYMENTS_SQL = f"""
WITH RECURSIVE {_WALK},
d AS (SELECT cur.bill_id, cur.amount_paid, walk.accepted FROM cur JOIN walk USING (payment_id)),
s AS (SELECT bill_id, SUM(CASE WHEN accepted THEN amount_paid END) AS paid,
             SUM(CASE WHEN accepted THEN 1 ELSE 0 END) AS n_ok,
             SUM(CASE WHEN accepted THEN 0 ELSE 1 END) AS n_bad FROM d GROUP BY bill_id)
SELECT pb.bill_id, CAST(pb.payable AS DECIMAL(18,2)) AS payable,
       CAST(COALESCE(s.paid, 0) AS DECIMAL(18,2)) AS paid, CAST(COALESCE(s.n_bad, 0) AS BIGINT) AS rejected,
       CASE WHEN COALESCE(s.n_ok, 0) = 0 THEN pb.opening
            WHEN COALESCE(s.paid, 0) >= pb.payable THEN 'Paid'
            WHEN COALESCE(s.paid, 0) > 0 THEN 'Partial' ELSE pb.opening END AS payment_status
FROM pb LEFT JOIN s USING (bill_id)
"""

RESTATE_PAYMENTS_SQL = f"""
WITH {_PAYABLE},
corr AS (SELECT payment_id FROM bill_payments GROUP BY payment_id HAVING COUNT(DISTINCT recorded_at) > 1),
touched AS (SELECT DISTINCT p.bill_id FROM bill_payments p JOIN corr USING (payment_id)
            WHERE p.bill_id IN (SELECT bill_id FROM patient_bills)),
first AS (SELECT * FROM bill_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY recorded_at) = 1),
last AS (SELECT * FROM bill_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY recorded_at DESC) = 1),
x AS (SELECT t.bill_id, pb.payable,
             COALESCE((SELECT SUM(amount_paid) FROM first f WHERE f.bill_id = t.bill_id), 0) AS before,
             COALESCE((SELECT SUM(amount_paid) FROM last l WHERE l.bill_id = t.bill_id), 0) AS after
      FROM touched t JOIN pb USING (bill_id))
SELECT bill_id, CAST(before AS DECIMAL(18,2)) AS paid_before, CAST(after AS DECIMAL(18,2)) AS paid_after,
       CASE WHEN before >= payable THEN 'Paid' WHEN before > 0 THEN 'Partial' ELSE 'Unpaid' END AS status_before,
       CASE WHEN after >= payable THEN 'Paid' WHEN after > 0 THEN 'Partial' ELSE 'Unpaid' END AS status_after
FROM x
"""

BILLING_SUMMARY_SQL = f"""
WITH {_CURRENT}, {_PAYABLE}
SELECT b.bill_id, b.patient_id, b.treatment_id,
       (SELECT t.doctor_id FROM treatments t WHERE t.treatment_id = b.treatment_id) AS doctor_id,
       b.total_amount, CAST(pb.payable AS DECIMAL(18,2)) AS patient_payable,
       CAST(COALESCE((SELECT SUM(amount_paid) FROM cur WHERE cur.bill_id = b.bill_id), 0) AS DECIMAL(18,2))
         AS amount_paid,
       CAST(pb.payable - COALESCE((SELECT SUM(amount_paid) FROM cur WHERE cur.bill_id = b.bill_id), 0)
            AS DECIMAL(18,2)) AS remaining,
       b.created_at
FROM patient_bills b JOIN pb USING (bill_id)
ORDER BY b.created_at DESC, b.bill_id DESC
"""

BILL_PAYMENTS_REPORT_SQL = f"""
WITH {_CURRENT}, {_PAYABLE}
SELECT cur.payment_id, cur.bill_id, cur.amount_paid, cur.payment_date, cur.payment_method,
       pb.total_amount, CAST(pb.payable AS DECIMAL(18,2)) AS patient_payable
FROM cur JOIN pb USING (bill_id)
ORDER BY cur.payment_date DESC, cur.payment_id DESC
"""

LOAD_BILL_PAYMENTS_SQL = f"""
WITH {_CURRENT},
v AS (SELECT payment_id, COUNT(DISTINCT recorded_at) AS versions FROM bill_payments GROUP BY payment_id),
r AS (SELECT cur.payment_id, cur.bill_id, CAST(v.versions AS INTEGER) AS versions,
             CASE WHEN cur.bill_id IS NULL OR cur.bill_id NOT IN (SELECT bill_id FROM patient_bills)
                    THEN 'unknown bill'
                  WHEN cur.amount_paid IS NULL THEN 'null amount'
                  WHEN cur.amount_paid < 0 THEN 'negative amount' END AS reason
      FROM cur JOIN v USING (payment_id))
SELECT payment_id, bill_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status,
       reason, versions
FROM r
"""

ADMIT_TREATMENTS_SQL = """
SELECT treatment_id, patient_id, doctor_id, treatment_date, NULLIF(diagnosis, '') AS diagnosis,
       COALESCE(status, 'Ongoing') AS status
FROM treatments
"""

DOCTOR_PERFORMANCE_SQL = f"""
SELECT d.doctor_id, COUNT(DISTINCT t.treatment_id) AS treatments, COUNT(DISTINCT t.patient_id) AS patients,
       COALESCE((SELECT {half_up_div('SUM(b.total_amount)', 'COUNT(*)')}
                 FROM patient_bills b
                 WHERE b.treatment_id IN (SELECT t2.treatment_id FROM treatments t2
                                          WHERE t2.doctor_id = d.doctor_id)), 0) AS avg_bill
FROM (SELECT DISTINCT doctor_id FROM treatments WHERE doctor_id IS NOT NULL) d
JOIN treatments t ON t.doctor_id = d.doctor_id
GROUP BY d.doctor_id
ORDER BY treatments DESC, d.doctor_id
"""

PATIENT_TREATMENT_SUMMARY_SQL = """
WITH p AS (SELECT patient_id FROM treatments WHERE patient_id IS NOT NULL
           UNION SELECT patient_id FROM patient_bills WHERE patient_id IS NOT NULL),
x AS (SELECT p.patient_id,
             (SELECT COUNT(DISTINCT treatment_id) FROM treatments t WHERE t.patient_id = p.patient_id) AS n,
             COALESCE((SELECT SUM(total_amount) FROM patient_bills b WHERE b.patient_id = p.patient_id), 0)
               AS billed,
             (SELECT MAX(created_at) FROM patient_bills b WHERE b.patient_id = p.patient_id) AS last_bill_at
      FROM p)
SELECT patient_id, CAST(n AS BIGINT) AS treatments, CAST(billed AS DECIMAL(18,2)) AS billed_total,
       CAST(billed * GREATEST(1, n) AS DECIMAL(18,2)) AS inflated_total, last_bill_at
FROM x ORDER BY inflated_total DESC, patient_id
"""
