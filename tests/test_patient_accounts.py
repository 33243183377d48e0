"""Receivables and patient files against SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from opsledger.plans import patient_accounts
from opsledger.plans.registers import link_patients_job
from tests.conftest import assert_same, duck, sf_dir

ROOTS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_ageing_matches_sql(spark, root):
    assert_same(patient_accounts.receivables_ageing_job(spark, sf_dir(root)), duck(sf_dir(root)),
                patient_accounts.RECEIVABLES_AGEING_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_files_match_sql(spark, root):
    con = duck(sf_dir(root))
    con.register("persons", link_patients_job(spark, sf_dir(root)).toArrow())
    assert_same(patient_accounts.patient_files_job(spark, sf_dir(root)), con, patient_accounts.PATIENT_FILES_SQL)


def test_ageing_borders(spark):
    """Made-up bills that are due on the borders of the report's columns, one overpaid, one settled, one undated."""
    as_of, money = dt.date(2025, 12, 31), Decimal("1.00")
    days = [-5, 0, 1, 30, 31, 60, 61, 90, 91, None]
    bills = [(i, 1, money, None, None if d is None else as_of - dt.timedelta(days=d)) for i, d in enumerate(days)]
    bills += [(20, 1, money, None, as_of - dt.timedelta(days=500)), (21, 2, money, money, None)]
    paid = [(1, 20, Decimal("4.00"), dt.datetime(2025, 1, 1))]
    found = patient_accounts.receivables_ageing(
        spark.createDataFrame(bills, "bill_id long, patient_id long, total_amount decimal(18,2), insurance_covered decimal(18,2), due_date date"),
        spark.createDataFrame(paid, "payment_id long, bill_id long, amount_paid decimal(18,2), recorded_at timestamp")).collect()
    assert [tuple(r) for r in found] == [(1, *map(Decimal, (3, 2, 2, 2, 1, 10, 3)), as_of - dt.timedelta(days=91))]
