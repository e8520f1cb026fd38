"""Code-list parsing, decoding, quarantine and port matching."""

from __future__ import annotations

import os

import pytest

from starmart.plans import codes
from tests.support import assert_matches_sql

CASES = [
    ("code_list_load", codes.CODE_LIST_SQL),
    ("decode_codes", codes.DECODE_CODES_SQL),
    ("arrivals_quarantine", codes.ARRIVALS_QUARANTINE_SQL),
    ("port_airport_match", codes.PORT_AIRPORT_MATCH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_code_job_matches_sql(spark, data_dir, dataset, name, sql):
    source = os.path.join(data_dir, dataset)
    job = getattr(codes, f"{name}_job")
    assert_matches_sql(job(spark, source), source, sql)


def test_parser_handles_comments_and_quoting(spark):
    # A made-up description file exercising every entry shape.
    text = [
        "/* header */",
        "  1 = 'before any block'",
        "value $ports",
        "\t'AB '\t=\t'Quoted '' label  ' ;",
        " /* a comment that spans",
        "   'CC' = 'inside comment'",
        " */  'DD' = 'after comment'",
        "   007 = 'leading zero'  /* trailing note */",
        "value numbers",
        "12='Twelve';",
        ";",
        "not an entry",
    ]
    lines = spark.createDataFrame(list(enumerate(text, start=1)), "line_no bigint, line string")
    rows = [tuple(r) for r in codes.code_list_entries(lines).orderBy("line_no").collect()]
    assert rows == [
        ("$ports", "AB", "Quoted ' label", 4),
        ("$ports", "DD", "after comment", 7),
        ("$ports", "007", "leading zero", 8),
        ("numbers", "12", "Twelve", 10),
    ]


def test_parser_ignores_partitioning(spark, data_dir):
    from starmart.sources.raw import read_raw
    lines = read_raw(spark, os.path.join(data_dir, "sf0.01"), "label_lines")
    one = sorted(tuple(r) for r in codes.code_list_entries(lines).collect())
    many = sorted(tuple(r) for r in codes.code_list_entries(lines.repartition(7)).collect())
    assert one == many


def test_quarantine_splits_all_rows(spark, data_dir):
    from starmart.plans.staging import stage_arrivals
    from starmart.session import run_dir
    from starmart.sources.raw import read_raw
    from starmart.sources.tables import read_table
    source = os.path.join(data_dir, "odd")
    staged = stage_arrivals(read_raw(spark, source, "arrivals"))
    root = run_dir(spark, "test-quarantine")
    entries = codes.stored_entries(spark, source, root)
    bad = codes.arrivals_quarantine(staged, entries, root).count()
    good = read_table(spark, root, "clean_arrivals").count()
    assert bad + good == staged.count() and bad > 0 and good > 0
