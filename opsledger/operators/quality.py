"""Data-quality rules: column checks, uniqueness, foreign keys and key-graph deletes.

Each check keeps every input row and adds what it found, so callers split the
result into accepted rows and a quarantine table with the reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose test is false, in rule order.

    A test that evaluates to NULL passes, as a SQL CHECK constraint does.
    """
    return F.array_compact(F.array(*[F.when(~test, F.lit(name)) for name, test in rules]))


def check_rows(df: DataFrame, rules: Sequence[tuple[str, Column]],
               failed: str = "failed", accepted: str = "accepted") -> DataFrame:
    """Add the failed rule names and an accepted flag to every row (one projection)."""
    return (df.withColumn(failed, failed_rules(rules))
              .withColumn(accepted, F.size(F.col(failed)) == 0))


def not_null_rules(*columns: str) -> list[tuple[str, Column]]:
    return [(f"{c}_not_null", F.col(c).isNotNull()) for c in columns]


def check_unique(df: DataFrame, keys: Sequence[str], order: str,
                 duplicate: str = "duplicate") -> DataFrame:
    """Flag rows that repeat an earlier row's key; the least ``order`` per key is kept.

    Keys containing a NULL never collide.  The first row per key is found with a
    partially aggregated ``min`` and joined back, so a key shared by many rows is
    combined map-side rather than sorted in one task.
    """
    keys = list(keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    firsts = (df.filter(has_key).groupBy(*keys)
                .agg(F.min(order).alias("_first")))
    joined = df.join(firsts, keys, "left")
    return (joined.withColumn(duplicate, F.coalesce(F.col(order) != F.col("_first"), F.lit(False)))
                  .drop("_first"))


def flag_present(child: DataFrame, parent: DataFrame, child_key: str,
                 parent_key: str, flag: str) -> DataFrame:
    """Add ``flag`` = the child's foreign key exists in the parent (NULL key counts as present)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = child.join(keys, child[child_key] == keys["_pk"], "left")
    return (joined.withColumn(flag, F.col(child_key).isNull() | F.col("_hit").isNotNull())
                  .drop("_pk", "_hit"))


def check_foreign_keys(child: DataFrame, parents: Sequence[tuple[str, DataFrame, str, str]],
                       missing: str = "missing") -> DataFrame:
    """Add ``missing`` = comma-joined names of the parents the row's keys do not find.

    ``parents`` holds ``(name, parent_df, child_key, parent_key)``; a NULL key passes.
    """
    out = child
    names = []
    for name, parent, ck, pk in parents:
        out = flag_present(out, parent, ck, pk, f"_has_{name}")
        names.append(name)
    missing_list = F.array_compact(F.array(*[F.when(~F.col(f"_has_{n}"), F.lit(n)) for n in names]))
    out = out.withColumn(missing, F.when(F.size(missing_list) > 0, F.array_join(missing_list, ",")))
    return out.drop(*[f"_has_{n}" for n in names])


# Referential actions of a foreign key when its parent row is deleted.
CASCADE, SET_NULL, RESTRICT = "cascade", "set_null", "restrict"


def delete_with_references(tables: dict[str, DataFrame], root: str, doomed: DataFrame,
                           references: Sequence[tuple[str, str, str, str, str]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``root`` whose key is in ``doomed`` and apply each foreign key's action.

    ``references`` lists ``(child, child_column, parent, parent_key, action)``
    with action ``cascade``, ``set_null`` or ``restrict`` (the default of a
    plain foreign key).  Tables are visited parent before child.  A parent row
    that a ``restrict`` child still references is not deleted and is reported;
    ``cascade`` deletes the referencing child rows (and follows their own
    references); ``set_null`` clears the child's column.  All steps are semi,
    anti and left joins on the key, so no table is collected.

    Returns the new tables and a report ``(table_name, action, rows)``.
    """
    spark = doomed.sparkSession
    parent_key = {p: pk for _, _, p, pk, _ in references}
    pk = parent_key.get(root) or doomed.columns[0]
    deleting = {root: doomed.select(F.col(doomed.columns[0]).alias(pk)).distinct()}
    out = dict(tables)
    report = []
    order = [root]
    for child, _, parent, _, _ in references:
        for name in (parent, child):
            if name not in order:
                order.append(name)
    for name in order:
        if name not in deleting:
            continue
        key = parent_key.get(name)
        keys = deleting[name]
        for child, col, parent, pkey, action in references:
            if parent == name and action == RESTRICT:
                held = out[child].select(F.col(col).alias(pkey)).distinct()
                blocked = keys.join(held, pkey, "left_semi")
                report.append((name, "blocked", blocked))
                keys = keys.join(held, pkey, "left_anti")
        deleting[name] = keys
        before = out[name]
        out[name] = before.join(keys, key or pk, "left_anti")
        report.append((name, "deleted", before.join(keys, key or pk, "left_semi")))
        for child, col, parent, pkey, action in references:
            if parent != name or action == RESTRICT:
                continue
            refs = keys.select(F.col(pkey).alias(col), F.lit(True).alias("_hit"))
            marked = out[child].join(refs, col, "left")
            if action == CASCADE:
                gone = marked.filter(F.col("_hit").isNotNull()).drop("_hit")
                child_key = parent_key.get(child)
                if child_key:
                    prior = deleting.get(child)
                    new_keys = gone.select(child_key).distinct()
                    deleting[child] = new_keys if prior is None else prior.unionByName(new_keys).distinct()
                else:
                    report.append((child, "deleted", gone))
                    out[child] = marked.filter(F.col("_hit").isNull()).drop("_hit")
            elif action == SET_NULL:
                report.append((child, "set_null", marked.filter(F.col("_hit").isNotNull())))
                out[child] = (marked.withColumn(col, F.when(F.col("_hit").isNull(), F.col(col)))
                              .drop("_hit").select(*tables[child].columns))
    summary = None
    for table_name, action, rows in report:
        part = rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table_name).alias("table_name"), F.lit(action).alias("action"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    if summary is None:
        summary = spark.createDataFrame([], "table_name string, action string, rows long")
    return out, summary
