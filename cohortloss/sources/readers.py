"""Reading panels from files, SQL or the catalog, and writing results out.

Text formats arrive untyped, so a CSV tape is read with every column as a
string and then cast by name.  A value that does not parse is an error that
names its column, not a silent null: one aggregate counts, per column, the
values that were present but failed to cast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloss.sources.loan_book import REQUIRED_COLUMNS as BOOK_REQUIRED
from cohortloss.sources.panel import REQUIRED_COLUMNS
from cohortloss.sources.tables import require_columns

# Types of the tape columns when a text source delivers them as strings.
PANEL_TYPES = {
    "loan_id": "string", "vintage_date": "date", "report_date": "date", "seasoning_month": "int",
    "fico_score": "int", "loan_amount": "double", "charge_off_flag": "int", "charge_off_amount": "double",
    "outstanding_balance": "double", "interest_rate": "double", "term": "int", "fico_band": "string",
    "risk_grade": "int", "product": "string", "source_file": "string", "received_at": "timestamp_ntz",
}

# Types of the loan book's columns, by their names in lower case.
BOOK_TYPES = {
    "loan_id": "string", "vintage_date": "date", "loan_amount": "double", "max_report_date": "date", "charge_off_date": "date",
    "charge_off_amount": "double", "fico_score": "int", "term": "int", "dti": "double", "product": "string",
}

EXPORT_FORMATS = ("parquet", "csv")

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*$")


def coerce_types(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast the named columns that ``df`` has (matched without case) to ``types``.

    With ``strict``, a value that is present but does not parse raises
    ``ValueError`` naming each such column and its count; otherwise it becomes
    null.  Empty strings count as absent.
    """
    lookup = {c.lower(): c for c in df.columns}
    present = {name: lookup[name.lower()] for name in types if name.lower() in lookup}
    casts = {name: F.col(src).try_cast(types[name]) for name, src in present.items()}
    if strict and casts:
        raw_present = {name: F.col(src).isNotNull() & (F.trim(F.col(src).cast("string")) != "")
                       for name, src in present.items()}
        bad = df.agg(*[F.count_if(raw_present[n] & casts[n].isNull()).alias(n) for n in casts]).first()
        failures = {n: bad[n] for n in casts if bad[n]}
        if failures:
            detail = ", ".join(f"{n} ({k} values)" for n, k in sorted(failures.items()))
            raise ValueError(f"values that do not parse as their type in: {detail}")
    out = df
    for name, src in present.items():
        out = out.withColumn(src, casts[name])
        if src != name:
            out = out.withColumnRenamed(src, name)
    return out


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet", strict: bool = True, **options) -> DataFrame:
    """Read a servicing tape from Parquet or CSV (with a header row) into panel types.

    CSV columns are read as strings and cast by name with ``coerce_types``.
    Missing required columns raise ``ValueError`` naming them.
    """
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(path)
    elif fmt == "csv":
        raw = spark.read.options(header="true", inferSchema="false", **options).csv(path)
        df = coerce_types(raw, PANEL_TYPES, strict=strict)
    else:
        raise ValueError(f"unknown panel format: {fmt!r}; use 'parquet' or 'csv'")
    have = {c.lower() for c in df.columns}
    missing = [c for c in REQUIRED_COLUMNS if c not in have]
    if missing:
        raise ValueError(f"loan panel is missing required columns: {', '.join(missing)}")
    return df


def read_loan_book(spark: SparkSession, path: str, fmt: str = "parquet", strict: bool = True, **options) -> DataFrame:
    """Read a one-row-per-loan book from Parquet or CSV (with a header row), for ``resolve_book`` and ``ingest_loan_book``.

    CSV columns are cast by name as in ``read_panel``.  Missing required columns raise ``ValueError`` naming them.
    """
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(path)
    elif fmt == "csv":
        df = coerce_types(spark.read.options(header="true", inferSchema="false", **options).csv(path), BOOK_TYPES, strict=strict)
    else:
        raise ValueError(f"unknown loan book format: {fmt!r}; use 'parquet' or 'csv'")
    require_columns(df, BOOK_REQUIRED, "loan book")
    return df


def read_sql_source(spark: SparkSession, source: str, args: dict | None = None) -> DataFrame:
    """A panel from the catalog: a table name, or a SQL query with optional named parameters."""
    if _IDENTIFIER.match(source.strip()) and not args:
        return spark.table(source.strip())
    return spark.sql(source, args=args)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows that have an id, vintage, month, score and principal."""
    return df.dropna(subset=["loan_id", "vintage_date", "seasoning_month", "fico_score", "loan_amount"])


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Project ``names``, matched without case; an unknown name raises ``ValueError``."""
    lookup = {c.lower(): c for c in df.columns}
    unknown = [n for n in names if n.lower() not in lookup]
    if unknown:
        raise ValueError(f"unknown columns: {', '.join(unknown)}")
    return df.select(*[F.col(lookup[n.lower()]).alias(n) for n in names])


def export_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder as Parquet or CSV with a header; other formats raise ``ValueError``.

    The folder must not exist yet: an export never replaces earlier files.
    CSV keeps microseconds and surrounding spaces.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format: {fmt!r}; use one of {', '.join(EXPORT_FORMATS)}")
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        # Keep microseconds and keep the spaces some ids carry, so a read-back gives the same values.
        (writer.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
    else:
        writer.parquet(path)
