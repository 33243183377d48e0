"""Find credentials in text, and weak candidates that only count together.

Three kinds of span are secrets by their own look: an assignment to a password
or token, an access key id and a long hexadecimal string.  Three more are weak:
a bare 40-character key, a user name and an endpoint are everyday text unless
their complement is near.  A credential is a secret with the identifier or the
endpoint it belongs to, so a weak identifier or endpoint is reported when a
secret lies in the same scope, i.e. within ``SCOPE`` characters, and a weak
secret when one of the other two does.  That test is an interval join:
spans are placed in cells as wide as a scope and a weak span looks into its own
and the neighbouring cells, as a semi-join that never lists pairs.

Spark has no function for the positions of all matches; they follow from the
lengths of the matches and of the pieces between them, summed per document.

Defined cases: a null text is empty and has no spans; repeated rows get the
same result each; an empty table gives an empty result; positions are code
points, ends exclusive.  Patterns take linear time on texts of any length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.session import checkpoint_root

SCOPE = 200


class Kind(NamedTuple):
    """A kind of span: ``least`` is the least length of regex group ``group``."""

    name: str
    role: str
    weak: bool
    pattern: str
    group: int = 0
    least: int = 1


# In this order spans that start together are listed.
KINDS = [
    Kind("assign", "secret", False,
         r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", "identifier", False, r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", "secret", False, r"[0-9a-f]{32,}"),
    Kind("key", "secret", True, r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"),
    Kind("user", "identifier", True, r"""((?i)username|user|login|account)["']?\x20*[:=]\x20*["']?[\w.@-]+"""),
    Kind("endpoint", "endpoint", True,
         r"""(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\x20\x09-\x0D"'<>]+|(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.])"""),
]


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Lengths around every match: the piece before it, the match, and its checked group."""
    pattern = F.lit(kind.pattern)
    found = F.struct(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("sizes"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), F.length).alias("checked"))
    return F.struct(F.lit(number).alias("kind"), F.when(text.rlike(kind.pattern), found).alias("found"))


def _doc_key(doc_id: Column, text: Column) -> Column:
    """Names a row by its content, so that equal rows share their spans."""
    return F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("-")), F.lit(" "), text))


def all_spans(rows: DataFrame) -> DataFrame:
    """Spans ``(doc_key, kind, start, end)`` of every kind, weak ones included, from ``doc_key, text``."""
    found = (rows.select("doc_key", F.explode(F.array(
                *[_matches(F.col("text"), i, k) for i, k in enumerate(KINDS)])).alias("k"))
             .filter("k.found is not null")
             .select("doc_key", "k.kind", F.posexplode(F.arrays_zip("k.found.gaps", "k.found.sizes",
                                                                    "k.found.checked")).alias("n", "m"))
             .filter("m.sizes is not null")
             .select("doc_key", "kind", "n", F.col("m.gaps").alias("gap"), F.col("m.sizes").alias("size"),
                     F.col("m.checked").alias("checked"))
             .dropDuplicates(["doc_key", "kind", "n"]))
    so_far = Window.partitionBy("doc_key", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(k.least) for k in KINDS]), F.col("kind") + 1)
    return (found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .filter(F.col("checked") >= least)
            .select("doc_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``spans`` without the weak ones that have no complement within ``scope`` characters."""
    role = F.element_at(F.array(*[F.lit(k.role) for k in KINDS]), F.col("kind") + 1)
    weak = F.col("kind").isin([i for i, k in enumerate(KINDS) if k.weak])
    cell = lambda c: F.floor(F.col(c) / scope)
    # A span covers all cells from its start to its end; a weak one looks one cell further each way.
    parts = spans.select("doc_key", F.col("start").alias("part_start"), F.col("end").alias("part_end"),
                         role.alias("part_role"), F.explode(F.sequence(cell("start"), cell("end"))).alias("cell"))
    looking = spans.filter(weak).withColumn("role", role).withColumn(
        "cell", F.explode(F.sequence(cell("start") - 1, cell("end") + 1)))
    complement = (F.col("role") == "secret") != (F.col("part_role") == "secret")
    near = (complement & (F.col("part_start") <= F.col("end") + scope)
            & (F.col("start") <= F.col("part_end") + scope))
    linked = (looking.alias("w").join(parts.alias("p"), (F.col("w.doc_key") == F.col("p.doc_key"))
                                      & (F.col("w.cell") == F.col("p.cell")) & near, "left_semi")
              .select("doc_key", "kind", "start", "end").distinct())
    return spans.filter(~weak).unionByName(linked)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Per document: ``spans``, an ordered array of (start, kind, end), kinds numbered as in ``KINDS``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), _doc_key(F.col(id_col), text).alias("doc_key"),
                       text.alias("text"))
    checkpoint_root(docs.sparkSession)
    spans = all_spans(rows).checkpoint()
    listed = (link_parts(spans, scope).groupBy("doc_key")
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (rows.select("doc_id", "doc_key").join(listed, "doc_key", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    strong = [i for i, k in enumerate(KINDS) if not k.weak]
    return found.select("doc_id", *[count(i).alias(f"n_{KINDS[i].name}") for i in strong],
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(strong))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
