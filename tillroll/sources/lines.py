"""Scans of the raw invoice-line table.

Every reader declares the eight-column schema instead of inferring it, so a
scan never samples the data and the types are the same whatever the source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.feedparse import missing, parse_time
from tillroll.schema import PRICE_TYPE, RAW_COLUMNS, RAW_SCHEMA

log = logging.getLogger(__name__)

CALENDAR_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,6})?)?)?$"

SHORT_PRICE = r"^-?[0-9]{1,14}(\.[0-9]{1,4})?$"  # fits the price type as it stands


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read raw invoice lines from Parquet or CSV files with the declared schema.

    CSV files are read as text and typed by :func:`normalize_types`, so codes
    keep leading zeros and ids written as ``17850.0`` still become integers.
    ``text`` files are database dumps, see :func:`dumped_fields`.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMA).options(**options).parquet(path).select(*RAW_COLUMNS)
    if fmt == "csv":
        text = ", ".join(f"`{c}` STRING" for c in RAW_COLUMNS)
        opts = {"header": "true", **options}
        return normalize_types(spark.read.schema(text).options(**opts).csv(path))
    if fmt == "text":
        return normalize_types(dumped_fields(spark.read.options(lineSep="\n", **options).text(path)))
    raise ValueError(f"unsupported format: {fmt}")


def dumped_fields(lines: DataFrame) -> DataFrame:
    """The eight fields, as text, of records in the tab-separated text format that databases dump and load.

    One record per line, in the order of the line schema. ``\\N`` is null, and
    an empty field is empty text. Tabs, line breaks and backslashes inside a
    field are written ``\\t``, ``\\n``, ``\\r`` and ``\\\\``, so large files can be
    split at any line. A line without exactly eight fields is an error.
    """
    def plain(field: Column) -> Column:
        marks = (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"))
        # Between doubled backslashes, every backslash starts a mark.
        part = lambda x: reduce(lambda text, mark: F.replace(text, F.lit(mark[0]), F.lit(mark[1])), marks, x)
        written = F.array_join(F.transform(F.split(field, r"\\\\"), part), "\\")
        return F.when(field != "\\N", F.when(F.contains(field, F.lit("\\")), written).otherwise(field))

    fields = F.split("value", "\t", -1)
    wrong = F.raise_error(F.concat(F.lit("expected 8 fields, found "), F.size(fields), F.lit(": "), F.left("value", F.lit(200))))
    record = lines.select(F.when(F.size(fields) == len(RAW_COLUMNS), fields).otherwise(wrong.cast("array<string>")).alias("fields"))
    return record.select(*[plain(F.col("fields")[i]).alias(name) for i, name in enumerate(RAW_COLUMNS)])


def _exact(text: Column, kind: str) -> Column:
    """The number written in ``text`` in any notation; null if it would lose digits."""
    wide = text.try_cast("decimal(38,10)")
    return F.when(wide.try_cast(kind) == wide, wide.try_cast(kind))


def _typed(name: str, kind: str) -> Column:
    """The value read from the text ``_name``; an error if there is a text but no value."""
    text, value = F.col(f"_{name}"), F.col(f"_{name}_value")
    wrong = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), text)).cast(kind)
    return F.when(value.isNotNull() | text.isNull(), value).otherwise(wrong).alias(name)


def normalize_types(df: DataFrame) -> DataFrame:
    """Type text columns of invoice lines into the raw schema.

    Codes, names and markets stay exactly as they are. Among numbers, '17850.0'
    is 17850, and empty text, 'nan' and 'n/a' are missing. A date that is no
    calendar time, or a number that cannot be read or would lose digits, is an
    error, as for a corrupt source.
    """
    text = lambda name: F.col(name).cast("string").alias(name)
    numbers = ("quantity", "unit_price", "customer_id")
    # In steps, so that every field is read once.
    df = df.withColumns({f"_{name}": F.trim(text(name)) for name in (*numbers, "invoice_date")})
    df = df.withColumns({f"_{name}": F.when(~missing(F.col(f"_{name}")), F.col(f"_{name}")) for name in numbers})
    price, time = F.col("_unit_price"), F.col("_invoice_date")
    df = df.withColumns(
        {
            "_quantity_value": F.coalesce(F.col("_quantity").try_cast("bigint"), _exact(F.col("_quantity"), "bigint")),
            "_customer_id_value": F.coalesce(F.col("_customer_id").try_cast("bigint"), _exact(F.col("_customer_id"), "bigint")),
            "_unit_price_value": F.when(price.rlike(SHORT_PRICE), price.try_cast(PRICE_TYPE)).otherwise(_exact(price, PRICE_TYPE.simpleString())),
            "_invoice_date_value": F.coalesce(F.when(time.rlike(CALENDAR_TIME), time.try_cast("timestamp_ntz")), parse_time(time)),
        }
    )
    return df.select(
        text("invoice_no"),
        text("stock_code"),
        text("description"),
        _typed("quantity", "bigint"),
        _typed("invoice_date", "timestamp_ntz"),
        _typed("unit_price", PRICE_TYPE.simpleString()),
        _typed("customer_id", "bigint"),
        text("country"),
    )


def jdbc_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10000,
    **properties: str,
) -> dict[str, str]:
    """Options for a parallel JDBC read of the line table.

    With a partition column Spark issues ``num_partitions`` range queries; its
    first range also takes rows whose partition column is null, so no row is
    lost. Bounds only steer the split, they never filter.
    """
    opts = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        **properties,
    }
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def scan_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read the eight line columns from a database table in parallel ranges."""
    opts = jdbc_options(url, table, **kwargs)
    df = spark.read.format("jdbc").options(**opts).load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


# Error conditions and Java exceptions that say a source is missing or unreadable.
SOURCE_CONDITIONS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "FAILED_JDBC")
SOURCE_EXCEPTIONS = ("java.sql.SQL", "java.io.FileNotFoundException", "java.net.ConnectException", "java.net.UnknownHostException", "java.lang.ClassNotFoundException")


def load_with_fallback(
    primary: Callable[[], DataFrame],
    fallback: Callable[[], DataFrame] | None,
    labels: tuple[str, str] = ("database", "files"),
) -> tuple[DataFrame, str]:
    """Load raw lines from ``primary``, or from ``fallback`` when the primary source fails.

    Scans are lazy, so the primary's rows are counted inside the ``try``. That
    opens every file but reads only the row counts at their ends, so a source of
    which one part is missing or broken is detected before any analysis runs.
    Only source errors trigger the fallback; if the fallback fails too,
    the primary's error is raised.
    """
    try:
        df = primary()
        df.count()
        log.info("raw lines served by %s", labels[0])
        return df, labels[0]
    except Exception as primary_error:  # classified below
        if not _is_source_error(primary_error) or fallback is None:
            raise
        log.warning("primary source failed (%s); trying %s", primary_error, labels[1])
        try:
            df = fallback()
            df.schema
        except Exception:
            raise primary_error
        log.info("raw lines served by %s", labels[1])
        return df, labels[1]


def _is_source_error(err: BaseException) -> bool:
    """Whether the source itself failed; a wrong column or a mistake in the code did not."""
    if isinstance(err, OSError):
        return True
    if isinstance(err, PySparkException) and (condition := err.getCondition()):
        return condition.startswith(SOURCE_CONDITIONS)
    signs = (*SOURCE_EXCEPTIONS, *(f"[{c}" for c in SOURCE_CONDITIONS))
    return any(sign in str(err) for sign in signs)
