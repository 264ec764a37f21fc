"""The project's stored tables and their schemas.

Each table is a Parquet dataset ``<tables_dir>/<name>.parquet``. Reads always
supply the schema so nothing is inferred (study codes such as '001' stay text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonekit.sources.fs import is_dir

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    # Raw rows of uploaded CSV files, bound to columns by header name.
    "ae_landed": _struct(
        ("upload_id", _L), ("line_no", T.IntegerType()),
        ("subject_id", _S), ("study_id", _S), ("adverse_event", _S), ("severity", _S),
        ("onset_date", _S), ("report_date", _S), ("patient_name", _S),
    ),
    # One row per uploaded object.
    "landed_files": _struct(
        ("upload_id", _L), ("file_key", _S), ("landed_at", _TS), ("n_bytes", _L), ("header", _S),
    ),
    # Events seen by the load trigger.
    "pipeline_events": _struct(
        ("event_id", _L), ("event_time", _TS), ("received_at", _TS), ("source", _S),
        ("detail_type", _S), ("bucket", _S), ("object_key", _S), ("object_size", _L),
        ("job_name", _S), ("job_run_id", _S), ("state", _S),
    ),
    # What load runs logged about their steps.
    "load_log": _struct(
        ("entry_id", _L), ("logged_at", _TS), ("job_run_id", _S), ("step", _S), ("records", _L),
    ),
    # Processed zone: valid rows; study_id is the partition column and comes last.
    "ae_processed": _struct(
        ("subject_id", _S), ("adverse_event", _S), ("severity", _S), ("onset_date", _S),
        ("report_date", _S), ("patient_name", _S), ("ingestion_timestamp", _TS), ("study_id", _S),
    ),
    # Quarantine zone: rejected rows with every reason.
    "ae_quarantine": _struct(
        ("subject_id", _S), ("study_id", _S), ("adverse_event", _S), ("severity", _S),
        ("onset_date", _S), ("report_date", _S), ("patient_name", _S),
        ("validation_error", _S), ("ingestion_timestamp", _TS),
    ),
    # Case narratives and the severity coded for them.
    "ae_narratives": _struct(("narrative_id", _L), ("narrative", _S), ("severity", _S)),
    # Corrections for quarantined values.
    "value_fixes": _struct(("column_name", _S), ("bad_value", _S), ("good_value", _S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of appended files.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder with a file-name filter, so
    files added next to it under the same name pattern are picked up too.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
