"""Sources and sinks: CSV inputs and stored tables round-trip exactly."""

from __future__ import annotations

import os

import pytest

from starmart.plans.staging import STAGED_AIRPORT_SCHEMA, stage_airports
from starmart.session import run_dir
from starmart.sources.csv import read_csv, read_semicolon_csv
from starmart.sources.raw import raw_schema, read_raw
from starmart.sources.sas import sas_ingest_job
from starmart.sources.tables import read_table, write_table
from tests.support import normalized


def test_csv_keeps_na_text_and_reads_empty_as_null(spark):
    root = run_dir(spark, "test-csv")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/a.csv", "w") as out:
        out.write("ident,continent,elevation_ft\nX1,NA,12.5\nX2,,\n")
    df = read_csv(spark, f"{root}/a.csv", "ident string, continent string, elevation_ft double")
    assert [tuple(r) for r in df.orderBy("ident").collect()] == [("X1", "NA", 12.5),
                                                                  ("X2", None, None)]


def test_semicolon_headers_with_spaces(spark):
    root = run_dir(spark, "test-csv2")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/d.csv", "w") as out:
        out.write("City;State;Foreign-born;Median Age\nAa ;Bb;12;30.5\n")
    df = read_semicolon_csv(spark, f"{root}/d.csv",
                            "city string, state string, foreign_born bigint, median_age double")
    assert tuple(df.first()) == ("Aa ", "Bb", 12, 30.5)


def test_airports_round_trip_through_csv(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    staged = stage_airports(read_raw(spark, source, "airport_codes"))
    root = run_dir(spark, "test-csv3")
    staged.write.option("header", True).option("escape", '"').option("nullValue", "").csv(f"{root}/airports")
    back = stage_airports(read_csv(spark, f"{root}/airports", STAGED_AIRPORT_SCHEMA))
    # Empty text cannot survive a CSV round trip; compare rows without it.
    kept = staged.where(" AND ".join(f"({c} IS NULL OR {c} <> '')" for c, t in
                                     [f.split() for f in STAGED_AIRPORT_SCHEMA.split(", ")]
                                     if t == "string"))
    assert normalized(back.collect()) == normalized(kept.collect())


def test_stored_tables_replace_and_round_trip(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    raw = read_raw(spark, source, "residence_countries")
    root = run_dir(spark, "test-tables")
    write_table(raw, root, "country")
    write_table(raw, root, "country")
    assert normalized(read_table(spark, root, "country").collect()) == normalized(raw.collect())


def test_sas_extracts_read_one_task_per_file(spark):
    import pandas as pd

    from starmart.sources.sas import read_sas_extracts
    from tests.xport import write_xport
    root = run_dir(spark, "test-sas")
    os.makedirs(root, exist_ok=True)
    columns = [("cicid", "num", 8), ("i94port", "char", 3), ("arrdate", "num", 8),
               ("occup", "char", 80)]
    # Made-up extract rows, including a missing number and blank text.
    months = {
        1: [(1, "NYC", 20454.0, "STU"), (2, "LOS", None, None)],
        2: [(3, "SFR", 20486.0, "A long occupation text"), (4, "", -1.5, "")],
    }
    for month, rows in months.items():
        write_xport(f"{root}/arrivals_{month:02d}.xpt", columns, rows)
        assert len(pd.read_sas(f"{root}/arrivals_{month:02d}.xpt", format="xport")) == len(rows)
    df = read_sas_extracts(spark, root, "arrivals_*.xpt")
    assert df.rdd.getNumPartitions() == 2
    got = sorted((r["cicid"], r["i94port"], r["arrdate"], r["occup"], r["i94yr"])
                 for r in df.collect())
    assert got == [(1, "NYC", 20454.0, "STU", None), (2, "LOS", None, None, None),
                   (3, "SFR", 20486.0, "A long occupation text", None),
                   (4, None, -1.5, None, None)]


def test_csv_fields_may_hold_quotes_separators_and_line_breaks(spark):
    root = run_dir(spark, "test-csv4")
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/a.csv", "w") as out:
        out.write('Name,iso country,ident\n"Old ""Red"" Field, North",US,X1\n"Two\nlines",NA,X2\n')
    schema = "ident string, name string, iso_country string"
    df = read_csv(spark, f"{root}/a.csv", schema, multi_line=True)
    assert sorted(map(tuple, df.collect())) == [("X1", 'Old "Red" Field, North', "US"),
                                                ("X2", "Two\nlines", "NA")]
    with pytest.raises(ValueError, match="elevation_ft"):
        read_csv(spark, f"{root}/a.csv", schema + ", elevation_ft double")


def test_stored_sas_files_give_the_arrivals_schema(spark, data_dir):
    df = sas_ingest_job(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == raw_schema("arrivals").names
    found = df.selectExpr("count(*)", "count(cicid)", "count(distinct i94mon)",
                          "count_if(i94port <> rtrim(i94port))").first()
    assert found[0] >= found[1] > 0 and found[2] == 12 and found[3] == 0


def test_semicolon_csv_keeps_quoted_line_breaks(spark):
    folder = run_dir(spark, "broken-lines")
    spark.createDataFrame([('City;State Code\n"New\nYork";NY',)], "value string").write.text(folder)
    rows = read_semicolon_csv(spark, folder, "city string, state_code string", multi_line=True)
    assert [tuple(row) for row in rows.collect()] == [("New\nYork", "NY")]
