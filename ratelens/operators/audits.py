"""Data-quality audits: declared table constraints as violation rows.

Parquet tables do not enforce keys, checks or widths, so an audit returns the
rows that break a constraint, labelled with the rule. All rules that a row can
break by itself are checked in one pass over the table; only keys and
references need further reads and a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose predicate is true (null = pass)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows that share their non-null key with another row."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key))
    return df.join(repeated, key, "left_semi")


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows whose non-null reference has no parent row."""
    parents = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_parent_key"))
    return (child.where(F.col(fk).isNotNull())
            .join(parents, F.col(fk) == F.col("_parent_key"), "left_anti"))


def audit_table(df: DataFrame, id_col: str, out_cols: list[Column], *,
                primary_key: bool = True,
                not_null: list[str] = (),
                checks: dict[str, Column] | None = None,
                widths: dict[str, int] | None = None,
                foreign_keys: list[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """All violations of one table: 'primary_key', 'not_null:COL',
    'check:NAME' (null passes), 'foreign_key:COL' and 'width:COL'."""
    rules = [("primary_key", F.col(id_col).isNull())] if primary_key else []
    rules += [(f"not_null:{c}", F.col(c).isNull()) for c in not_null]
    rules += [(f"check:{name}", ~ok) for name, ok in (checks or {}).items()]
    rules += [(f"width:{c}", F.length(c) > n) for c, n in (widths or {}).items()]
    frames = [df.select(*out_cols, F.explode(failed_rules(rules)).alias("rule"))] if rules else []
    joined = [("primary_key", repeated_keys(df, id_col))] if primary_key else []
    joined += [(f"foreign_key:{fk}", foreign_key_violations(df, fk, parent, pk)) for fk, parent, pk in foreign_keys]
    frames += [rows.select(*out_cols, F.lit(rule).alias("rule")) for rule, rows in joined]
    return union_all(frames)
