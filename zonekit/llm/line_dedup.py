"""Remove passages of three or more lines that occurred before in the corpus.

Windows of three consecutive lines overlap, so a longer repeated passage is a run of
repeated windows and goes as a whole. The first occurrence, by doc_id and then by
place in the text, stays. Where a text repeats a passage of its own that overlaps the
repeat, as in a run of equal lines, the passage keeps its lines and only those beyond it
go. Windows without a word don't count.

NULL and short texts have no window and stay as they are, and so does the row of a
document of which no line is left: its text is empty. Rows that agree in doc_id and
text are one document and are treated alike. All columns are kept, whatever their
names. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import native_text as N
from zonekit.llm.tables import documents, stored

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, document, place, window): a row for each window that holds a word."""
    marks = F.transform(N.lines(F.col("text")), lambda x: F.when(N.has_word(x), F.xxhash64(x)))
    windows = N.let(
        marks,
        lambda m: F.when(
            F.size(m) >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size(m) - WINDOW),
                lambda i: F.when(
                    F.coalesce(*(F.get(m, i + k) for k in range(WINDOW))).isNotNull(),
                    F.xxhash64(*(F.coalesce(F.get(m, i + k), F.lit(0)) for k in range(WINDOW))),
                ),
            ),
        ),
    )
    document = F.xxhash64("doc_id", "text").alias("document")
    return docs.select("doc_id", document, F.posexplode(windows).alias("place", "window")).where("window IS NOT NULL")


def repeated_places(docs: DataFrame) -> DataFrame:
    """(document, places, firsts): where the windows start that occurred before, and where those
    first occurred that did so in the same document."""
    found = stored(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "document", "place")
    repeated = found.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = found.join(repeated, "window").where(~place.eqNullSafe(F.col("first")))
    own = F.when(F.col("first.document") == F.col("document"), F.col("first.place"))
    return later.groupBy("document").agg(F.collect_set("place").alias("places"), F.collect_set(own).alias("firsts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``; the struct column ``row`` has their columns with the text
    that is left, and n_lines and n_removed count lines."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    split = N.lines(F.col("row.text"))

    def left(covered, x):
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), covered), lambda i: F.get(x, i))

    def lines(starts):
        return F.flatten(F.transform(starts, lambda p: F.array(*(p + k for k in range(WINDOW)))))

    covered = F.array_except(lines("places"), lines("firsts"))
    kept = F.when(F.col("places").isNotNull(), N.let(split, lambda x: left(covered, x)))
    joined = rows.join(repeated_places(docs), "document", "left").select(
        "row", F.size(split).cast("bigint").alias("n_lines"), kept.alias("kept")
    )
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    return joined.select(
        F.col("row").withField("text", text).alias("row"),
        "n_lines",
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("bigint").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the text that is left, and how many lines went."""
    cleaned = remove_repeated_lines(documents(spark, tables_dir))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "row.text")
