"""Declared schemas of the operational tables and a typed Parquet scan.

Every table is read with its declared ``StructType`` rather than the schema
found in the files: a retyped column fails at the scan, a missing one is read as
NULL and an extra one is left out.  Projection and filters given
to the returned DataFrame are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _D = T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CART_ITEM = _struct(("product_id", _L), ("quantity", _S))
FESTIVAL = _struct(("festival_id", _L), ("festival_name", _S), ("location", _S),
                   ("start_date", _D), ("end_date", _D), ("festival_type", _S))
VENUE = _struct(("venue_id", _L), ("venue_name", _S), ("city", _S),
                ("capacity", _I), ("status", _S))
OPTION = _struct(("text", _S), ("isCorrect", _B))
QUESTION = _struct(("_id", _S), ("questionText", _S), ("questionType", _S),
                   ("options", T.ArrayType(OPTION)), ("points", _I))

SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(
        ("product_id", _L), ("product_name", _S), ("category_id", _L),
        ("category_name", _S), ("barcode", _S), ("description", _S),
        ("price", MONEY), ("cost_price", MONEY), ("stock_quantity", _I),
        ("min_stock_level", _I), ("is_active", _B), ("updated_at", _TS)),
    "pos_orders": _struct(
        ("order_id", _L), ("order_number", _S), ("customer_id", _L),
        ("cashier_id", _L), ("order_date", _TS), ("discount_amount", MONEY),
        ("status", _S), ("payment_method", _S), ("payment_status", _S),
        ("created_at", _TS)),
    "order_lines": _struct(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L),
        ("line_no", _I), ("quantity", _I), ("unit_price", MONEY),
        ("created_at", _TS)),
    "checkout_carts": _struct(
        ("cart_id", _L), ("customer_id", _L), ("employee_id", _L),
        ("payment_method", _S), ("discount", _S),
        ("items", T.ArrayType(CART_ITEM)), ("submitted_at", _TS)),
    "treatments": _struct(
        ("treatment_id", _L), ("patient_id", _L), ("doctor_id", _L),
        ("treatment_date", _D), ("diagnosis", _S), ("description", _S),
        ("medicine_prescribed", _S), ("follow_up_date", _D), ("status", _S),
        ("recorded_at", _TS)),
    "patient_bills": _struct(
        ("bill_id", _L), ("patient_id", _L), ("treatment_id", _L),
        ("total_amount", MONEY), ("insurance_covered", MONEY), ("due_date", _D),
        ("created_at", _TS)),
    "bill_payments": _struct(
        ("payment_id", _L), ("bill_id", _L), ("amount_paid", MONEY),
        ("payment_date", _D), ("payment_method", _S), ("transaction_id", _S),
        ("recorded_at", _TS)),
    "movie_revisions": _struct(
        ("movie_id", _L), ("revision", _I), ("title", _S), ("genre", _S),
        ("release_year", _I), ("duration", _I), ("budget", MONEY),
        ("revenue", MONEY), ("language", _S), ("country", _S),
        ("director_id", _L), ("director_name", _S), ("status", _S),
        ("festival", FESTIVAL), ("changed_at", _TS)),
    "screenings": _struct(
        ("screening_id", _L), ("movie_id", _L), ("venue", VENUE),
        ("screening_date", _D), ("screening_time", _S), ("ticket_price", MONEY),
        ("tickets_sold", _I), ("tickets_available", _I), ("screening_type", _S),
        ("recorded_at", _TS)),
    "quizzes": _struct(
        ("_id", _S), ("title", _S), ("description", _S), ("createdBy", _S),
        ("questions", T.ArrayType(QUESTION)), ("timeLimit", _I),
        ("category", _S), ("difficulty", _S), ("isPublic", _B),
        ("createdAt", _TS), ("updatedAt", _TS)),
    "quiz_attempts": _struct(
        ("attempt_id", _S), ("user", _S), ("quiz", _S),
        ("answers", T.MapType(_S, _I)), ("timeLeft", _I), ("submittedAt", _TS)),
    "utterances": _struct(
        ("utterance_id", _L), ("user_id", _L), ("session_id", _L),
        ("spoken_at", _TS), ("received_at", _TS), ("text", _S)),
    "users": _struct(
        ("user_id", _L), ("username", _S), ("email", _S), ("role", _S), ("is_active", _B), ("created_at", _TS)),
    "app_requests": _struct(
        ("request_id", _L), ("kind", _S), ("user_id", _L), ("username", _S), ("email", _S), ("success", _B),
        ("product_id", _L), ("stock_quantity", _S), ("submitted_at", _TS)),
    "hospital_entries": _struct(
        ("entry_id", _L), ("kind", _S), ("name", _S), ("contact", _S), ("email", _S), ("patient_id", _L),
        ("doctor_id", _L), ("specialization_id", _L), ("department_id", _L), ("insurance_id", _L),
        ("company_id", _L), ("room_number", _S), ("hire_date", _D), ("salary", MONEY), ("policy_number", _S),
        ("coverage_details", _S), ("coverage_limit", MONEY), ("valid_till", _D), ("premium_amount", MONEY),
        ("age", _I), ("gender", _S), ("admission_date", _D), ("appointment_date", _TS), ("status", _S),
        ("notes", _S), ("created_at", _TS)),
    "film_entries": _struct(
        ("entry_id", _L), ("kind", _S), ("name", _S), ("movie_id", _L), ("actor_id", _L), ("director_id", _L),
        ("festival_id", _L), ("gender", _S), ("nationality", _S), ("birth_year", _I), ("debut_year", _I),
        ("role", _S), ("is_lead", _B), ("salary", MONEY), ("year", _I), ("category", _S), ("prize_money", MONEY),
        ("is_winner", _B), ("written_at", _TS)),
    "conversations": _struct(
        ("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan table ``name`` from ``root`` with its declared schema.

    ``columns`` optionally projects the scan; Catalyst would prune unused
    columns anyway, this only makes a narrow read explicit at the call site.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Scan several tables of one folder at once."""
    return [read_table(spark, root, name) for name in names]


def read_existing(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet.

    Goes through Spark's own file system layer, so it works the same on local
    disks and on cluster storage.
    """
    from pyspark.errors import AnalysisException
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
