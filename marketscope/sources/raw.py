"""Typed scans of raw parquet or CSV archives."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscope.sources.schemas import REQUIRED, SCHEMAS


FOOTER_THREADS = 16


class SchemaMismatch(ValueError):
    """A raw file does not carry the columns or types its table declares."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet files written without the "adjusted to UTC" flag read as zone-less
    # timestamps; files written with it carry the same instants.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, stamps) and isinstance(declared, stamps)


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise SchemaMismatch when a declared column is missing or of another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _compatible(have[field.name], field.dataType):
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_raw_table(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "parquet", every_file: bool = False,
                   options: dict | None = None) -> DataFrame:
    """Scan one raw archive with its declared schema, failing on mismatches.

    Parquet: the file schema is compared with the declaration before the scan
    (``every_file=True`` checks each file's own schema rather than one), and the
    vectorised reader fails on any file whose column types differ.
    CSV: rows are parsed in FAILFAST mode, so a malformed row fails the job, and
    so does a header that does not match the declared columns.
    """
    options = dict(options or {})
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("mode", "FAILFAST")
        options.setdefault("enforceSchema", "false")  # columns must stand in the declared order
        options.setdefault("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        return spark.read.schema(schema).options(**options).csv(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}")
    probe = spark.read.parquet(path)
    check_schema(probe.schema, schema, path)
    if every_file:
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            list(pool.map(lambda file: check_schema(spark.read.parquet(file).schema, schema, file), probe.inputFiles()))
    return spark.read.schema(schema).options(**options).parquet(path)


def require_filled(df: DataFrame, columns: tuple[str, ...], table: str) -> DataFrame:
    """Fail the job on a row where a column promised to be filled is null.

    Spark reads a column missing from one file of a folder as nulls; the
    check turns that (and any other broken row) into an error. It is a
    filter, so Catalyst keeps it even when the columns are not selected.
    """
    if not columns:
        return df
    broken = None
    for c in columns:
        broken = F.col(c).isNull() if broken is None else broken | F.col(c).isNull()
    message = F.lit(f"{table}: a row lacks one of {', '.join(columns)}")
    return df.where(F.when(broken, F.raise_error(message)).otherwise(F.lit(True)))


def load(spark: SparkSession, raw_dir: str, table: str, strict: bool = False) -> DataFrame:
    """Read raw table ``table`` stored as ``<raw_dir>/<table>.parquet``.

    With ``strict`` every file must hold all declared columns, and every row
    must fill the table's promised ones.
    """
    df = read_raw_table(spark, f"{raw_dir.rstrip('/')}/{table}.parquet", SCHEMAS[table], every_file=strict)
    return require_filled(df, REQUIRED[table], table) if strict else df
