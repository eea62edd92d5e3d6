"""Data checks that stand in for declared constraints.

Parquet has no keys or references, so the loaders check the rows they are
about to write: required columns, primary keys, references, text widths
and number text.  Each check is a set-based aggregate (child keys are
pre-aggregated before an anti join with the parent), so checking the click
log costs one scan.  The report functions return counts and never fail;
``require_valid`` turns non-zero counts into a failed job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, number_or_null
from coursepulse.schema import (
    FOREIGN_KEYS,
    MISSING_MARKER,
    NUMBER_TEXT_COLUMNS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    TEXT_WIDTHS,
)
from coursepulse.sources.raw import RawTables
from coursepulse.sources.staging import Tables, match_registrations


class LoadRejected(ValueError):
    """Raised when rows a loader would write break a rule; nothing has been written."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("load rejected: " + "; ".join(problems))
        self.problems = list(problems)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_counts(df: DataFrame, table: str, counts: dict[str, Column], name_col: str, value_col: str) -> DataFrame:
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = F.array(*[
        F.struct(F.lit(k).alias(name_col), F.col(f"c{i}").cast("bigint").alias(value_col))
        for i, k in enumerate(counts)
    ])
    return agg.select(F.lit(table).alias("table_name"), F.inline(pairs))


# --- not null ---------------------------------------------------------------

def not_null_counts(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each listed column of one table, in one pass."""
    return _long_counts(df, table, {c: count_if(F.col(c).isNull()) for c in columns}, "column_name", "null_rows")


def not_null_violations(t: Tables) -> DataFrame:
    """NULLs in every required column of the six typed tables (zero counts included)."""
    return _union([not_null_counts(t.as_dict()[name], name, cols) for name, cols in REQUIRED_COLUMNS.items()])


# --- primary keys -----------------------------------------------------------

def key_counts(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, duplicate_keys, duplicate_rows, null_key_rows) for one table's key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = ~any_null & (F.col("n") > 1)
    return per_key.agg(
        count_if(dup).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    ).select(F.lit(table).alias("table_name"), "duplicate_keys", "duplicate_rows", "null_key_rows")


def primary_key_violations(t: Tables) -> DataFrame:
    """Duplicate and NULL keys in the five keyed tables."""
    tables = t.as_dict()
    return _union([key_counts(tables[name], name, keys) for name, keys in PRIMARY_KEYS.items()])


# --- references -------------------------------------------------------------

def orphan_counts(child: DataFrame, parent: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """(relationship, orphan_rows, orphan_keys): child rows whose non-NULL reference has no parent."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    per_key = child.where(non_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
    ).select(F.lit(name).alias("relationship"), "orphan_rows", "orphan_keys")


def foreign_key_orphans(t: Tables) -> DataFrame:
    """Orphaned child rows for the six declared relationships (unknown clickers are not checked)."""
    tables = t.as_dict()
    return _union([
        orphan_counts(tables[child], tables[parent], keys, name)
        for name, (child, parent, keys) in FOREIGN_KEYS.items()
    ])


# --- widths and number text -------------------------------------------------

def _bad_number(text: Column, kind: str) -> Column:
    target = "int" if kind == "int" else "decimal(5,2)"
    return text.isNotNull() & (text != MISSING_MARKER) & number_or_null(text, target).isNull()


def _text_sources(raw: RawTables) -> dict[str, DataFrame]:
    """Per typed table with number columns, the raw rows its loader would write (numbers still text)."""
    return {
        "assessments": raw.assessment_raw,
        "registrations": match_registrations(raw.student_registration, raw.student_info),
        "student_assessments": raw.student_assessment,
    }


def bound_counts(t: Tables, raw: RawTables | None, table: str) -> DataFrame | None:
    """(table_name, column_name, bad_rows) for one table's width and number-text checks.

    Tables with number columns are checked on the raw text the loader
    casts (text columns are copied unchanged, so widths agree); the others
    on the typed rows.  Returns None when the table has nothing to check.
    """
    widths = TEXT_WIDTHS.get(table, {})
    numbers = {c: k for (tb, c), k in NUMBER_TEXT_COLUMNS.items() if tb == table}
    if numbers:
        if raw is None:
            raise ValueError(f"number checks of {table} need the raw extract")
        df = _text_sources(raw)[table]
    else:
        df = t.as_dict()[table]
    counts = {c: count_if(F.length(c) > n) for c, n in widths.items()}
    counts.update({c: count_if(_bad_number(F.col(c), kind)) for c, kind in numbers.items()})
    return _long_counts(df, table, counts, "column_name", "bad_rows") if counts else None


def column_bound_violations(t: Tables, raw: RawTables) -> DataFrame:
    """Over-wide text and unparsable or overflowing number text, per checked column."""
    tables = ["courses", "students", "registrations", "assessments", "student_assessments", "vle_interactions"]
    return _union([p for p in (bound_counts(t, raw, name) for name in tables) if p is not None])


# --- rule sets per loader ---------------------------------------------------

# Start of the error message raised by a row that breaks a row-level rule.
RULE_BROKEN = "rule broken by a row of"


def row_level_rules(table: str) -> bool:
    """True when every rule of ``table`` can be decided row by row.

    Such a table has no primary key and no number text to parse: its rules
    are required columns, text widths and references to small parents.
    """
    return table not in PRIMARY_KEYS and not any(tb == table for tb, _ in NUMBER_TEXT_COLUMNS)


def guard_rows(rows: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with its row-level rules enforced as they pass (batch or stream).

    A row that breaks a rule raises an error inside the task, so the write
    that consumes these rows fails and Spark's commit protocol publishes
    none of its files.  Parents' distinct keys are few, so Spark broadcasts
    them by its own size threshold and does not shuffle the rows.
    """
    cols = rows.columns
    bad = F.lit(False)
    for c in REQUIRED_COLUMNS.get(table, []):
        bad = bad | F.col(c).isNull()
    for c, n in TEXT_WIDTHS.get(table, {}).items():
        bad = bad | (F.length(c) > n)
    checked = rows
    refs = [(parent, keys) for child, parent, keys in FOREIGN_KEYS.values() if child == table]
    for j, (parent, keys) in enumerate(refs):
        known = parents[parent].select(*keys).distinct().withColumn(f"_known{j}", F.lit(True))
        checked = checked.join(known, list(keys), "left")
        orphan = F.col(f"_known{j}").isNull()
        for k in keys:
            orphan = orphan & F.col(k).isNotNull()
        bad = bad | orphan
    message = F.concat(F.lit(f"{RULE_BROKEN} {table}: "), F.to_json(F.struct(*cols)))
    return checked.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))).select(*cols)


def _keyless_reports(t: Tables, table: str) -> list[DataFrame]:
    """(rule, n) reports of a table without a primary key, from one aggregate of its rows.

    The click log is such a table and by far the largest: its NULL, width
    and reference checks all come from one aggregate keyed by the
    referencing columns (a few rows per course run, partial sums map-side),
    which then meets the parents' distinct keys; checking it is one scan.
    """
    tables = t.as_dict()
    refs = [(name, parent, keys) for name, (child, parent, keys) in FOREIGN_KEYS.items() if child == table]
    group = list(dict.fromkeys(k for _, _, keys in refs for k in keys))
    rules = {f"NULL {table} {c}": count_if(F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(table, [])}
    rules.update({f"bad value {table} {c}": count_if(F.length(c) > n) for c, n in TEXT_WIDTHS.get(table, {}).items()})
    per = tables[table].groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows"), *[c.alias(f"r{i}") for i, c in enumerate(rules.values())]
    )
    totals = [F.sum(f"r{i}") for i in range(len(rules))]
    names = list(rules)
    for j, (name, parent, keys) in enumerate(refs):
        known = tables[parent].select(*keys).distinct().withColumn(f"_known{j}", F.lit(True))
        per = per.join(known, list(keys), "left")
        orphan = F.col(f"_known{j}").isNull()
        for k in keys:
            orphan = orphan & F.col(k).isNotNull()
        totals.append(F.sum(F.when(orphan, F.col("_rows"))))
        names.append(f"orphan {name}")
    if not names:
        return []
    summed = per.agg(*[c.alias(f"t{i}") for i, c in enumerate(totals)])
    pairs = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("n"))
        for i, rule in enumerate(names)
    ])
    return [summed.select(F.inline(pairs))]


def rule_reports(t: Tables, raw: RawTables | None, table: str) -> list[DataFrame]:
    """(rule, n) reports of one typed table's rules: n rows break the rule."""
    has_numbers = any(tb == table for tb, _ in NUMBER_TEXT_COLUMNS)
    if row_level_rules(table):
        return _keyless_reports(t, table)
    reports: list[DataFrame] = []
    if table in REQUIRED_COLUMNS:
        reports.append(
            not_null_counts(t.as_dict()[table], table, REQUIRED_COLUMNS[table])
            .select(F.concat_ws(" ", F.lit("NULL"), "table_name", "column_name").alias("rule"), F.col("null_rows").alias("n"))
        )
    if table in PRIMARY_KEYS:
        kc = key_counts(t.as_dict()[table], table, PRIMARY_KEYS[table])
        reports.append(kc.select(F.concat_ws(" ", F.lit("repeated key"), "table_name").alias("rule"), F.col("duplicate_rows").alias("n")))
        reports.append(kc.select(F.concat_ws(" ", F.lit("NULL key"), "table_name").alias("rule"), F.col("null_key_rows").alias("n")))
    tables = t.as_dict()
    for name, (child, parent, keys) in FOREIGN_KEYS.items():
        if child == table:
            reports.append(orphan_counts(tables[child], tables[parent], keys, name).select(
                F.concat_ws(" ", F.lit("orphan"), "relationship").alias("rule"), F.col("orphan_rows").alias("n")
            ))
    if raw is not None or not has_numbers:
        b = bound_counts(t, raw, table)
        if b is not None:
            reports.append(b.select(F.concat_ws(" ", F.lit("bad value"), "table_name", "column_name").alias("rule"), F.col("bad_rows").alias("n")))
    return reports


def _problems(reports: list[DataFrame]) -> list[str]:
    # All reports in one job: Spark runs their stages together and reuses shared inputs.
    if not reports:
        return []
    rows = _union(reports).where(F.col("n") > 0).collect()
    return [f"{r['rule']}: {r['n']} rows" for r in rows]


def table_problems(spark: SparkSession, t: Tables, raw: RawTables | None, table: str) -> list[str]:
    """Human-readable rule violations of one typed table (empty when it may be written)."""
    return _problems(rule_reports(t, raw, table))


def require_valid(spark: SparkSession, t: Tables, raw: RawTables | None, tables: Sequence[str]) -> None:
    """Fail (LoadRejected) if any listed typed table breaks a rule; all tables are checked in one job."""
    problems = _problems([r for table in tables for r in rule_reports(t, raw, table)])
    if problems:
        raise LoadRejected(problems)
