"""Raw inputs read from delimited files and the description of the code lists."""

from __future__ import annotations

from starmart.plans.source_files import read_source_file


def test_columns_are_bound_by_header_and_text_is_kept(spark, tmp_path):
    # Invented listings: columns out of order, a quote, a separator and a line break.
    (tmp_path / "airport_codes.csv").write_text(
        'name,ident,type,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,'
        'iata_code,local_code,coordinates\n'
        '"Old ""Red"" Field, North\nSide",X1,small,12.5,NA,US,US-QV, Town,,,,"1.5, 2.5"\n')
    row = read_source_file(spark, str(tmp_path), "airport_codes").first()
    assert (row["ident"], row["name"]) == ("X1", 'Old "Red" Field, North\nSide')
    assert (row["continent"], row["gps_code"], row["municipality"]) == ("NA", None, " Town")
    assert row["elevation_ft"] == 12.5


def test_countries_come_from_the_description(spark, tmp_path):
    # An invented description, in which code 101 is listed twice.
    (tmp_path / "labels.txt").write_text(
        "/* 300 = 'COMMENT' */\nvalue i94cntyl\n  101 = 'OLD'\n  102 = 'O''LAND'\n  101 = 'NEW'\n;\n"
        "value $i94prtl\n 'ABC' = 'PORT'\n;\n")
    rows = read_source_file(spark, str(tmp_path), "residence_countries").collect()
    assert sorted(map(tuple, rows)) == [(101, "NEW"), (102, "O'LAND")]
