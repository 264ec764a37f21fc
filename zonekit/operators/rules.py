"""Declarative row rules evaluated as native Spark expressions.

A :class:`Rule` is a name, the column it reports on, a boolean condition that is
true when a row *fails*, and the failure message. Any list of rules can be
applied to any DataFrame: validation is a single projection inside whole-stage
codegen, with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.dates import parse_iso_date
from zonekit.functions.text import is_blank, is_present

ERROR_SEPARATOR = ", "


@dataclass(frozen=True)
class Rule:
    """One check: ``fails`` is true (never NULL) when the row breaks it.

    ``derived`` lists helper columns (name, expression) the condition reads, such
    as a parsed date. :func:`validate` computes each helper once per row, in a
    projection before the checks, instead of once per rule that reads it.
    """

    name: str
    column: str
    fails: Column
    message: Column
    derived: tuple[tuple[str, Column], ...] = ()


def _date_of(column: str) -> tuple[str, Column]:
    return (f"__date_{column}", parse_iso_date(F.col(column)))


def _with_derived(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[str]]:
    helpers: dict[str, Column] = {}
    for r in rules:
        for name, expr in r.derived:
            helpers.setdefault(name, expr)
    if not helpers:
        return df, []
    return df.withColumns(helpers), list(helpers)


def _quoted(c: Column) -> Column:
    return F.concat(F.lit("'"), c, F.lit("'"))


def required(column: str) -> Rule:
    """Fails on NULL, empty or white-space-only values."""
    return Rule("required", column, is_blank(F.col(column)), F.lit(f"Missing required field: {column}"))


def matches(column: str, pattern: str, label: str | None = None) -> Rule:
    """Fails when a present value does not match the Java regex ``pattern``."""
    c = F.col(column)
    fails = is_present(c) & ~F.coalesce(c.rlike(pattern), F.lit(False))
    text = label or f"Invalid {column} format: "
    return Rule("pattern", column, fails, F.concat(F.lit(text), _quoted(c)))


def one_of(column: str, values: Sequence[str]) -> Rule:
    """Fails when a present value is not exactly one of ``values`` (case-sensitive)."""
    c = F.col(column)
    fails = is_present(c) & ~c.isin(list(values))
    return Rule("allowed_values", column, fails, F.concat(F.lit(f"Invalid {column} value: "), _quoted(c)))


def iso_date(column: str) -> Rule:
    """Fails when a present value is not a real date written as YYYY-MM-DD."""
    c = F.col(column)
    name, expr = _date_of(column)
    fails = is_present(c) & F.col(name).isNull()
    return Rule("iso_date", column, fails, F.concat(F.lit(f"Invalid {column} format: "), _quoted(c)), ((name, expr),))


def not_before(later: str, earlier: str) -> Rule:
    """Fails when both dates are valid and ``later`` precedes ``earlier``.

    Reported on the ``later`` column. Equal dates pass; invalid or missing dates
    are not judged here (the date rules report them).
    """
    lo, hi = F.col(earlier), F.col(later)
    lo_d, hi_d = _date_of(earlier), _date_of(later)
    fails = F.coalesce(F.col(hi_d[0]) < F.col(lo_d[0]), F.lit(False))
    message = F.concat(F.lit(f"{later} "), _quoted(hi), F.lit(f" is before {earlier} "), _quoted(lo))
    return Rule("date_order", later, fails, message, (lo_d, hi_d))


def error_text(rules: Sequence[Rule]) -> Column:
    """Every failure message in rule order joined by ', ', or NULL if none."""
    parts = [F.when(r.fails, r.message) for r in rules]
    return F.nullif(F.concat_ws(ERROR_SEPARATOR, *parts), F.lit(""))


def with_rule_inputs(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[str]]:
    """``df`` with the helper columns the rules read, and their names (to drop later)."""
    return _with_derived(df, rules)


def validate(df: DataFrame, rules: Sequence[Rule], output: str = "validation_error") -> DataFrame:
    """Add ``output``: the joined failure messages, NULL when the row passes."""
    prepared, helpers = _with_derived(df, rules)
    return prepared.withColumn(output, error_text(rules)).drop(*helpers)


def rejected(df: DataFrame, rules: Sequence[Rule], output: str = "validation_error") -> DataFrame:
    """The rows that fail any rule, with the joined failure messages in ``output``.

    A plain filter on ``output`` would be moved below the helper columns, which then
    are computed again for each check that reads them. An explode of no or one text stays.
    """
    prepared, helpers = _with_derived(df, rules)
    return prepared.withColumn(output, F.explode(F.array_compact(F.array(error_text(rules))))).drop(*helpers)


def failures(rules: Sequence[Rule]) -> Column:
    """Array of struct(rule, column_name, message) for the rules a row fails."""
    entries = [
        F.when(
            r.fails,
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.column).alias("column_name"), r.message.alias("message")),
        )
        for r in rules
    ]
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def failure_rows(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, failed rule): ``keep`` columns plus rule, column_name, message.

    A narrow operator (explode of a short array), so it needs no shuffle.
    """
    prepared, _ = _with_derived(df, rules)
    return prepared.select(*keep, F.explode(failures(rules)).alias("_f")).select(
        *keep, "_f.rule", "_f.column_name", "_f.message"
    )


def failure_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Rows failing each rule, per group of ``by``: by..., rule, column_name, record_count.

    Counted with one conditional count per rule in a single aggregate, so the
    shuffle carries one partial row per group and task, not one row per failure.
    Only (group, rule) pairs with at least one failure are returned.
    """
    aggs = [F.count_if(r.fails).alias(f"_n{i}") for i, r in enumerate(rules)]
    prepared, _ = _with_derived(df, rules)
    grouped = prepared.groupBy(*by).agg(*aggs) if by else prepared.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.col(f"_n{i}").alias("record_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return (
        grouped.select(*by, F.inline(entries))
        .where(F.col("record_count") > 0)
    )
