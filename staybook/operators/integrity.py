"""Integrity rules of the booking database as bulk DataFrame operators.

Parquet tables enforce no keys, so each rule returns new DataFrames: a
verdict per row, the surviving rows, or the rewritten tables. Parents with a
TINYINT key (services, add-on items, payment types) hold at most 256 rows and
are broadcast; every other parent is joined by key and left to adaptive
execution. Child keys are aggregated before they meet a parent, so a guest
who owns a large share of the rows costs one row per task, not one per
booking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staybook.operators.conform import column_list
from staybook.sources.catalog import REFERENCES, TABLES, references_to


def parent_keys(db: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """The key column of a parent table, broadcast when its key type bounds
    the table to 256 rows."""
    key = TABLES[parent].key
    keys = db[parent].select(key).where(F.col(key).isNotNull()).distinct()
    if isinstance(TABLES[parent].schema[key].dataType, T.ByteType):
        keys = F.broadcast(keys)
    return keys


def keys_present(values: DataFrame, value_col: str, db: Mapping[str, DataFrame],
                 parent: str) -> DataFrame:
    """The distinct values of `values[value_col]` that are keys of `parent`.

    The parent is cut down to the batch's values first with an inner join,
    which lets Spark broadcast the batch side when it is small and never
    shuffles or de-duplicates a large parent as a whole."""
    key = TABLES[parent].key
    wanted = values.select(F.col(value_col).alias(key)).where(F.col(key).isNotNull()).distinct()
    if isinstance(TABLES[parent].schema[key].dataType, T.ByteType):
        return wanted.join(parent_keys(db, parent), key, "left_semi")
    return db[parent].select(key).join(wanted, key).distinct()


def null_columns(df: DataFrame, columns: list[str]) -> F.Column:
    """Names of the listed columns that are NULL, in order, joined by ','."""
    return column_list([(c, F.col(c).isNull()) for c in columns])


def check_not_null(df: DataFrame, columns: list[str], key: str = "seq") -> DataFrame:
    """`key, accepted, null_columns` for every row."""
    nulls = null_columns(df, columns)
    return df.select(key, nulls.isNull().alias("accepted"), nulls.alias("null_columns"))


def check_domains(df: DataFrame, failures: list[tuple[str, F.Column]],
                  key: str = "seq") -> DataFrame:
    """`key, accepted, failed_columns` for every row; a failure flag is true
    when the column's value does not fit its declared type or length."""
    failed = column_list(failures)
    return df.select(key, failed.isNull().alias("accepted"), failed.alias("failed_columns"))


def first_arrivals(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Rows whose `key` was not supplied by a row earlier in `order`.

    The first arrival per key comes from a partial aggregate and is joined back
    on (key, order), so a key repeated by many rows spreads over many tasks.
    """
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_first"))
    return df.join(first, (df[key] == first[key]) & (df[order] == first["_first"]), "left_semi")


def check_primary_key(df: DataFrame, key: str, stored: DataFrame | None,
                      order: str = "seq") -> DataFrame:
    """`order, key, accepted` for rows that supply `key`.

    A row is refused when its key is already stored or was supplied by a row
    earlier in `order`; the first arrival of a new key is accepted.
    """
    supplied = df.where(F.col(key).isNotNull()).select(order, key)
    firsts = first_arrivals(supplied, key, order).select(order, F.lit(True).alias("_first"))
    out = supplied.join(firsts, order, "left")
    ok = F.col("_first").isNotNull()
    if stored is not None:
        wanted = supplied.select(key).distinct()
        taken = stored.select(key).join(wanted, key).distinct() \
            .select(F.col(key).alias("_taken"))
        out = out.join(taken, out[key] == taken["_taken"], "left")
        ok = ok & F.col("_taken").isNull()
    return out.select(order, key, ok.alias("accepted"))


def flag_missing_parents(df: DataFrame, refs: list[tuple[str, str]],
                         db: Mapping[str, DataFrame]) -> DataFrame:
    """Adds `_missing_<column>` flags: true when the column is not NULL and names
    no row of its parent table. `refs` pairs a column with its parent table."""
    out = df
    for column, parent in refs:
        key = TABLES[parent].key
        keys = keys_present(df, column, db, parent).select(F.col(key).alias(f"_found_{column}"))
        out = out.join(keys, out[column] == keys[f"_found_{column}"], "left")
        out = out.withColumn(
            f"_missing_{column}",
            F.col(column).isNotNull() & F.col(f"_found_{column}").isNull(),
        ).drop(f"_found_{column}")
    return out


def check_foreign_keys(df: DataFrame, refs: list[tuple[str, str]],
                       db: Mapping[str, DataFrame], key: str = "seq") -> DataFrame:
    """`key, broken_key`: one row per row and per reference it breaks."""
    flagged = flag_missing_parents(df.select(key, *[c for c, _ in refs]), refs, db)
    broken = F.filter(
        F.array(*[F.when(F.col(f"_missing_{c}"), F.lit(c)) for c, _ in refs]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(key, F.explode(broken).alias("broken_key"))


def referential_audit(db: Mapping[str, DataFrame]) -> DataFrame:
    """`child_table, child_column, orphans` for every reference between stored
    tables: how many rows name a parent that is not stored.

    Each table is read once as a child and once as a parent. The values of all
    references are counted first (a partial aggregate), so a value that many rows
    share meets its parent once."""
    values = keys = None
    for child in dict.fromkeys(r.child for r in REFERENCES):
        own = F.array(*[F.struct(F.lit(i).alias("_ref"), F.lit(r.parent).alias("_parent"),
                                 F.col(r.column).cast("bigint").alias("_key"))
                        for i, r in enumerate(REFERENCES) if r.child == child])
        part = db[child].select(F.inline(own))
        values = part if values is None else values.unionByName(part)
    for parent in dict.fromkeys(r.parent for r in REFERENCES):
        part = db[parent].select(F.lit(parent).alias("_parent"), F.col(TABLES[parent].key).cast("bigint").alias("_key"))
        keys = part if keys is None else keys.unionByName(part)
    missing = values.where("_key is not null").groupBy("_ref", "_parent", "_key").agg(F.count("*").alias("_rows")) \
        .join(keys, ["_parent", "_key"], "left_anti")
    # one sum for each reference, so that those without orphans have a row too
    sums = [F.struct(F.lit(r.child).alias("child_table"), F.lit(r.column).alias("child_column"),
                     F.coalesce(F.sum(F.when(F.col("_ref") == i, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphans"))
            for i, r in enumerate(REFERENCES)]
    return missing.agg(F.array(*sums).alias("_sums")).select(F.inline("_sums"))


def referencing_keys(db: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """Distinct parent-key values that some child row still refers to."""
    key = TABLES[parent].key
    parts = [db[r.child].select(F.col(r.column).alias(key)).where(F.col(key).isNotNull())
             for r in references_to(parent)]
    used = parts[0]
    for p in parts[1:]:
        used = used.unionByName(p)
    return used.distinct()


def delete_restrict(db: Mapping[str, DataFrame], parent: str,
                    keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows by key unless a child row refers to them.

    Returns `(verdicts, remaining)`: `key, deleted` for each listed key that
    is stored, and the parent table without the deleted rows.
    """
    key = TABLES[parent].key
    listed = keys.select(key).distinct().join(db[parent].select(key), key, "left_semi")
    used = referencing_keys(db, parent).withColumn("_used", F.lit(True))
    verdicts = listed.join(used, key, "left").select(
        key, F.col("_used").isNull().alias("deleted"))
    deleted = verdicts.where("deleted").select(key)
    remaining = db[parent].join(deleted, key, "left_anti")
    return verdicts, remaining


class KeyCollision(ValueError):
    """A new key equals a stored key that is not itself being changed."""


def cascade_collisions(db: Mapping[str, DataFrame], parent: str, mapping: DataFrame) -> DataFrame:
    """New keys of `mapping` (`old_key, new_key`) that would collide."""
    key = TABLES[parent].key
    stored = db[parent].select(F.col(key).alias("_k"))
    moved = mapping.select(F.col("old_key").alias("_k"))
    kept = stored.join(moved, "_k", "left_anti")
    new = mapping.select(F.col("new_key").alias("_k")).groupBy("_k").agg(F.count("*").alias("_n"))
    clash_kept = new.join(kept, "_k", "left_semi").select("_k")
    clash_each_other = new.where("_n > 1").select("_k")
    return clash_kept.unionByName(clash_each_other).distinct()


def update_cascade(db: Mapping[str, DataFrame], parent: str,
                   mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Change parent keys through `mapping` (`old_key, new_key`) and rewrite
    every child reference.

    Raises KeyCollision, before anything is computed downstream, when a new
    key is already taken. Returns the rewritten tables and a report
    `table_name, column_name, rows_changed`.
    """
    if cascade_collisions(db, parent, mapping).limit(1).count() > 0:
        raise KeyCollision(f"new {parent} keys collide with stored keys")
    key = TABLES[parent].key
    m = mapping.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    targets = [(parent, key)] + [(r.child, r.column) for r in references_to(parent)]
    tables: dict[str, DataFrame] = {}
    report = None
    for table, column in targets:
        df = db[table]
        cols = df.columns
        joined = df.join(m, df[column] == m["_old"], "left")
        rewritten = joined.select(*[
            F.coalesce(F.col("_new"), F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c == column else F.col(c) for c in cols
        ])
        tables[table] = rewritten
        changed = joined.where(F.col("_new").isNotNull() & (F.col("_new") != F.col(column))) \
            .agg(F.count("*").cast("bigint").alias("rows_changed")) \
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "rows_changed")
        report = changed if report is None else report.unionByName(changed)
    return tables, report


def _referential_audit_sql() -> str:
    parts = [f"""SELECT '{r.child}' AS child_table, '{r.column}' AS child_column,
  CAST(COUNT(*) AS BIGINT) AS orphans FROM {r.child} c
WHERE c.{r.column} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = c.{r.column})""" for r in REFERENCES]
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_AUDIT_SQL = _referential_audit_sql()
