"""Treatment network: patients and doctors whose removal disconnects their part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators.graph import articulation_points
from opsledger.sources.tables import read_table

# Vertex keys: doctors and patients share one id space in the graph, so the
# kind is folded into the key's lowest bit.
_DOCTOR, _PATIENT = 0, 1


def treatment_edges(treatments: DataFrame) -> DataFrame:
    """One edge per treatment with both a doctor and a patient."""
    t = treatments.filter(F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull())
    return t.select((F.col("doctor_id") * 2 + _DOCTOR).alias("src"),
                    (F.col("patient_id") * 2 + _PATIENT).alias("dst"))


def treatment_cut_vertices(treatments: DataFrame) -> DataFrame:
    """Doctors and patients whose removal splits the treatment network they belong to."""
    cut = articulation_points(treatment_edges(treatments))
    return cut.select(F.when(F.col("v") % 2 == _DOCTOR, F.lit("doctor")).otherwise(F.lit("patient")).alias("kind"),
                      F.floor(F.col("v") / 2).cast("long").alias("vertex_id"))


def articulation_points_job(spark: SparkSession, root: str) -> DataFrame:
    return treatment_cut_vertices(read_table(spark, root, "treatments"))
