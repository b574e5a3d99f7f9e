"""Readers: declared-schema CSV and Parquet scans, text typing, JDBC options, and plan properties."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.operators import kpi, prepare
from tillroll.plans import catalog, jobs
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.lines import CALENDAR_TIME, jdbc_options, load_with_fallback, normalize_types, read_lines

# Made-up export rows: ids written as floats, 'NaN' numbers, blanks and a leading-zero code.
CSV = """invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country
700101,004417b,TIN ROBOT MONEY BOX,6,2022-03-04 08:26:00,2.55,31007.0,United Kingdom
700102,51880,PAPER KITE BLUE,NaN,2022-03-04 08:28:00,1.85,31007.0,United Kingdom
C700103,MANUAL,Goodwill,-1,2022-03-04 09:41:00,27.50,31020.0,United Kingdom
700104,51902,WOODEN SPOON SET, 24 ,2022-03-04 09:41:00,nan,,France
"""


def test_csv_scan_types_text(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text(CSV)
    df = read_lines(spark, str(path), fmt="csv")
    assert df.schema == RAW_SCHEMA
    rows = {r["invoice_no"]: r for r in df.collect()}
    assert rows["700101"]["stock_code"] == "004417b"
    assert rows["700101"]["customer_id"] == 31007
    assert rows["700102"]["quantity"] is None
    assert rows["700104"]["quantity"] == 24
    assert rows["700104"]["unit_price"] is None and rows["700104"]["customer_id"] is None
    assert rows["C700103"]["invoice_date"] == dt.datetime(2022, 3, 4, 9, 41)
    assert rows["700101"]["unit_price"] == Decimal("2.5500")
    valid = prepare.clean_sales(df)
    assert sorted(r["invoice_no"] for r in valid.collect()) == ["700101"]


def _dump(tmp_path, *records):
    """A made-up text dump; every record lists its eight fields as written."""
    folder = tmp_path / "dump"
    folder.mkdir()
    (folder / "part-0").write_text("".join("\t".join(r) + "\n" for r in records), newline="")
    return str(folder)


GOOD = ("0001", "0042a", "CUP", "3", "2022-01-31 23:59:00", "1.2500", "31007", "France ")


def test_text_dump_keeps_every_value(spark, tmp_path):
    odd = ("", r"a\\nb", r" \"tab\tbreak\nreturn\r\\ ", r"\N", "2022-02-01 00:00:00.123456", "-11062.0600", r"\N", "Côte, d'Ivoire\u2028")
    empty = (r"\N",) * 8
    source = _dump(tmp_path, GOOD, odd, empty, GOOD)
    out = str(tmp_path / "tables")
    raw = jobs.import_text_lines(spark, source, out)
    assert raw.schema == RAW_SCHEMA
    good = ("0001", "0042a", "CUP", 3, dt.datetime(2022, 1, 31, 23, 59), Decimal("1.2500"), 31007, "France ")
    strange = ("", "a\\nb", ' \\"tab\tbreak\nreturn\r\\ ', None, dt.datetime(2022, 2, 1, 0, 0, 0, 123456), Decimal("-11062.0600"), None, "Côte, d'Ivoire\u2028")
    assert sorted(map(tuple, raw.collect()), key=repr) == sorted([good, good, strange, (None,) * 8], key=repr)
    clean = jobs.read_clean_lines(spark, f"{out}/clean_lines").collect()
    assert [(r.invoice_no, r.total_amount) for r in clean] == [("0001", Decimal("3.7500"))] * 2


@pytest.mark.parametrize("place, value", [(4, "2023-02-30 10:00:00"), (4, "2023"), (4, ""), (4, "2023-01-01 10:00:00+02:00"), (3, "many"), (3, "1.5"), (5, "1.23456"), (6, "99999999999999999999"), (7, "France\textra")])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unreadable_records_fail_the_import(spark, tmp_path, place, value, ansi):
    bad = tuple(value if i == place else v for i, v in enumerate(GOOD))
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="unreadable|expected 8 fields"):
        read_lines(session, _dump(tmp_path, GOOD, bad), fmt="text").collect()


def test_partly_broken_source_falls_back(spark, sf0001, tmp_path):
    folder = tmp_path / "lines"
    raw = read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet"))
    raw.repartition(4).write.parquet(str(folder))
    primary, fallback = (lambda: read_lines(spark, str(folder))), (lambda: raw.limit(7))
    assert load_with_fallback(primary, fallback)[1] == "database"
    # A made-up broken part file among good ones.
    (folder / "part-99999-broken.parquet").write_bytes(b"PAR1 broken off")
    df, served = load_with_fallback(primary, fallback)
    assert served == "files" and df.count() == 7


def test_parquet_round_trip_keeps_rows_and_types(spark, sf0001, tmp_path):
    raw = read_lines(spark, os.path.join(sf0001, "invoice_lines.parquet"))
    out = str(tmp_path / "copy")
    raw.write.parquet(out)
    back = read_lines(spark, out)
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_jdbc_options_split_ranges():
    opts = jdbc_options(
        "jdbc:sqlserver://db:1433;databaseName=sales",
        "dbo.invoice_lines",
        partition_column="invoice_date",
        lower_bound="2021-12-01",
        upper_bound="2023-12-01",
        num_partitions=24,
        user="reader",
    )
    assert opts["partitionColumn"] == "invoice_date"
    assert opts["numPartitions"] == "24"
    assert opts["preferTimestampNTZ"] == "true"
    assert opts["user"] == "reader"
    plain = jdbc_options("jdbc:x", "t")
    assert "partitionColumn" not in plain


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf001):
    raw = read_lines(spark, os.path.join(sf001, "invoice_lines.parquet"))
    sales = prepare.filter_sales(prepare.clean_sales(raw), "France", "2023-01-01", "2023-03-31")
    plan = _plan(kpi.kpis(sales))
    for pushed in ("EqualTo(country,France)", "GreaterThanOrEqual(invoice_date", "LessThan(invoice_date",
                   "GreaterThan(quantity,0)", "GreaterThan(unit_price"):
        assert pushed in plan, pushed
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in schema and "stock_code" not in schema


def test_no_python_in_line_plans(spark, sf001):
    for job in (catalog.kpis, catalog.quality_checks, catalog.product_pairs, catalog.cohort_retention,
                catalog.rfm_segments, catalog.ingest_feed, catalog.feed_quality_by_file):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_rank_searches_keep_windows_partitioned(spark, sf001):
    """Windows in the median and RFM plans are partitioned, so none runs over all lines in one task."""
    for job in (catalog.period_comparison, catalog.rfm_scores, catalog.cohort_retention):
        tree = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for line in tree.splitlines():
            if "Window [" in line:
                assert "], [], [" not in line, (job.__name__, line)


def test_raw_columns_order():
    assert tuple(f.name for f in RAW_SCHEMA.fields) == RAW_COLUMNS


def test_every_text_field_is_read_once(spark, capsys):
    texts = spark.createDataFrame([("1", "a", "b", "17850.0", "1/2/2021 3:04", "+2.50", " 1E2 ", None), ("1", "a", "b", "nan", "2021-01-02", ".5", "", "")], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    typed = normalize_types(texts)
    typed.explain()
    assert capsys.readouterr().out.count(CALENDAR_TIME) == 1
    first, second = typed.collect()
    assert (first.quantity, str(first.invoice_date), str(first.unit_price), first.customer_id) == (17850, "2021-01-02 03:04:00", "2.5000", 100)
    assert (second.quantity, str(second.invoice_date), str(second.unit_price), second.customer_id) == (None, "2021-01-02 00:00:00", "0.5000", None)
