"""Drop documents of hosts whose documents mostly break quality rules.

Every document is measured once. Per host, the share of documents that break each
rule is estimated with a beta prior fitted to all hosts, so a host with two
documents is judged by what hosts are like, and a large one by its own record. A
host is rejected if for some rule that share is above a limit.

A NULL or empty text has no words and fails. Documents without a host are judged by
themselves. Repeated rows count as often as they occur. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import native_text as N
from zonekit.llm.tables import documents, stored

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# The rules that count against a host: name and what breaks it.
RULES: dict[str, Column | str] = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repeated_words": f"n_repeat_words > {MAX_REPEATED_SHARE} * n_words",
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
}


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, host and the counts that the rules look at, one row per document."""
    counted = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        N.let(
            N.words(F.col("text")),
            lambda w: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                N.n_covered_by_repeats(N.windows(w, 3), 3).alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("bigint").alias("n_symbols"),
        N.let(
            F.filter(N.lines(F.col("text")), N.has_word),
            lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"), F.size(F.array_distinct(x)).cast("bigint").alias("n_distinct")),
        ).alias("of_lines"),
    )
    return counted.select(
        "doc_id", "host", "of_words.*", "n_symbols", "of_lines.n_lines",
        (F.col("of_lines.n_lines") - F.col("of_lines.n_distinct")).alias("n_dup_lines"),
    )


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """(host, host_rate, host_kept): the largest estimated share among the rules."""
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(F.expr(f"int({broken})")).alias(rule) for rule, broken in RULES.items())
    )
    hosts = stored(hosts, "host-rule-failures")
    moments = hosts.agg(
        *(F.avg(F.col(rule) / F.col("n")).alias(f"{rule}_mean") for rule in RULES),
        *(F.var_samp(F.col(rule) / F.col("n")).alias(f"{rule}_var") for rule in RULES),
    ).first()

    def shrunk(rule: str) -> Column:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        # The prior weighs as many documents as fit the spread between hosts.
        weight = min(1000.0, max(1.0, mean * (1 - mean) / var - 1)) if var else 1000.0
        return (F.col(rule) + mean * weight) / (F.col("n") + weight)

    rate = F.greatest(*map(shrunk, RULES))
    return hosts.select("host", rate.alias("host_rate"), (rate <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Each document's measures, whether it fails by itself, and whether it is kept."""
    measured = stored(measures(docs), "document-measures")
    failed = F.expr(f"({RULES['too_short']}) OR ({RULES['repeated_words']})")
    return (
        measured.join(host_verdicts(measured, max_rate), "host", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce("host_kept", F.lit(True)))
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every stored document and the verdict on it."""
    return judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
