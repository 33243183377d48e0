"""Hospital billing against SQL, and the admission fold against a plain loop."""

import datetime as dt
from decimal import Decimal

import pytest

from opsledger.plans import hospital
from tests.conftest import assert_same, duck, sf_dir

ROOTS = ["sf0.001", "sf0.01", "odd"]

CASES = [
    ("patient_payable", hospital.patient_payable_job, hospital.PATIENT_PAYABLE_SQL),
    ("payment_status", hospital.payment_status_job, hospital.PAYMENT_STATUS_SQL),
    ("admit_payments", hospital.admit_payments_job, hospital.ADMIT_PAYMENTS_SQL),
    ("settle_bill_payments", hospital.settle_bill_payments_job, hospital.SETTLE_BILL_PAYMENTS_SQL),
    ("restate_payments", hospital.restate_payments_job, hospital.RESTATE_PAYMENTS_SQL),
    ("billing_summary", hospital.billing_summary_job, hospital.BILLING_SUMMARY_SQL),
    ("bill_payments_report", hospital.bill_payments_report_job, hospital.BILL_PAYMENTS_REPORT_SQL),
    ("load_bill_payments", hospital.load_bill_payments_job, hospital.LOAD_BILL_PAYMENTS_SQL),
    ("admit_treatments", hospital.admit_treatments_job, hospital.ADMIT_TREATMENTS_SQL),
    ("doctor_performance", hospital.doctor_performance_job, hospital.DOCTOR_PERFORMANCE_SQL),
    ("patient_treatment_summary", hospital.patient_treatment_summary_job,
     hospital.PATIENT_TREATMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    path = sf_dir(root)
    assert_same(job(spark, path), duck(path), sql)


def test_payable_example(spark):
    bills = spark.createDataFrame([(1, Decimal("1000.00"), Decimal("300.00"))],
                                  "bill_id long, total_amount decimal(18,2), insurance_covered decimal(18,2)")
    row = hospital.patient_payable(bills).first()
    assert row.patient_payable == Decimal("700.00") and row.payment_status == "Partial"


def _model(payments, payable):
    """Row-at-a-time admission: the rule written as a plain loop."""
    out, acc = {}, {}
    for p in sorted(payments, key=lambda p: (str(p[1]), p[4], p[0])):
        pid, bill, amt = p[0], p[1], p[2]
        cap = payable.get(bill)
        first = bill not in acc
        ok = first or cap is None or amt is None or acc[bill] + amt <= cap
        acc.setdefault(bill, Decimal(0))
        if ok:
            acc[bill] += amt or 0
        out[pid] = ok
    return out


def test_admission_matches_loop(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(1, 10, Decimal("60"), dt.date(2025, 1, 1), t0),
            (2, 10, Decimal("50"), dt.date(2025, 1, 1), t0 + dt.timedelta(1)),
            (3, 10, Decimal("40"), dt.date(2025, 1, 1), t0 + dt.timedelta(2)),
            (4, 10, None, dt.date(2025, 1, 1), t0 + dt.timedelta(3)),
            (5, 11, Decimal("500"), dt.date(2025, 1, 1), t0),
            (6, 11, Decimal("-5"), dt.date(2025, 1, 1), t0 + dt.timedelta(1)),
            (7, 99, Decimal("5"), dt.date(2025, 1, 1), t0),
            (8, None, Decimal("5"), dt.date(2025, 1, 1), t0)]
    payments = spark.createDataFrame(
        [(a, b, c, d, None, None, e) for a, b, c, d, e in rows],
        "payment_id long, bill_id long, amount_paid decimal(18,2), payment_date date, "
        "payment_method string, transaction_id string, recorded_at timestamp")
    bills = spark.createDataFrame([(10, Decimal("100"), None), (11, Decimal("100"), Decimal("50"))],
                                  "bill_id long, total_amount decimal(18,2), insurance_covered decimal(18,2)")
    got = {r.payment_id: r.accepted for r in hospital.admit_payments(payments, bills).collect()}
    assert got == _model(rows, {10: Decimal("100"), 11: Decimal("50")})
    assert got[1] and not got[2] and got[3] and got[4]


def test_settlement_writes_every_table(spark, tmp_path):
    path = sf_dir("odd")
    paths = hospital.run_settlement(spark, f"{path}/patient_bills.parquet", f"{path}/bill_payments.parquet",
                                    str(tmp_path / "run"))
    payments = spark.read.parquet(f"{path}/bill_payments.parquet")
    current = payments.select("payment_id").distinct().count()
    loaded = spark.read.parquet(paths["payments"]).count()
    held = spark.read.parquet(paths["payments_quarantine"])
    assert loaded + held.count() == current
    assert {r.reason for r in held.select("reason").distinct().collect()} <= {"unknown bill", "exceeds payable"}
    assert spark.read.parquet(paths["bills"]).count() == spark.read.parquet(f"{path}/patient_bills.parquet").count()
