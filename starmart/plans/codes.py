"""Code lists: parse the description file, decode arrivals, validate and match ports.

The description file declares value lists (``value NAME`` blocks holding
``code = 'label'`` entries) between ``/* ... */`` comments.  Parsing keeps
the file's line order: comment state and the current block carry down the
lines through ordered windows.  The file is a fixed-size description of about
a thousand lines, so those windows hold it in one partition by design; every
later use of the entries is a broadcast lookup of a few hundred rows.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.lookups import sized_broadcast
from starmart.plans.staging import stage_airports, stage_arrivals, with_staging
from starmart.session import run_dir
from starmart.sources.raw import read_raw
from starmart.sources.tables import read_table, write_table

# An entry line: a code (digits or quoted text), '=', a quoted label, optional ';'.
ENTRY_PATTERN = r"^\s*('[^']*'|\d+)\s*=\s*'((?:[^']|'')*)'\s*;?\s*$"
# A line opening a value list; the name keeps a leading '$'.
BLOCK_PATTERN = r"^\s*value\s+(\S+)\s*$"

COUNTRY_LIST = "i94cntyl"
PORT_LIST = "$i94prtl"
MODE_LIST = "i94model"
STATE_LIST = "i94addrl"
# Code of the state list that stands for all other codes.
OTHER_STATE_CODE = "99"
# Visa categories, given only in a comment of the description file.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}


def _last_position(line: Column, reversed_marker: str) -> Column:
    """1-based start of the last occurrence of a two-character marker, 0 if none."""
    hit = F.instr(F.reverse(line), reversed_marker)
    return F.when(hit == 0, F.lit(0)).otherwise(F.length(line) - hit)


def _outside_comments(line: Column, starts_inside: Column) -> Column:
    """The text of a line that lies outside ``/* ... */`` comments."""
    after_close = F.when(F.instr(line, "*/") > 0,
                         F.expr("substr(__line, instr(__line, '*/') + 2)")).otherwise(F.lit(""))
    opened = F.when(starts_inside, after_close).otherwise(line)
    closed = F.regexp_replace(opened, r"/\*.*?\*/", " ")
    return F.regexp_replace(closed, r"/\*.*$", "")


def code_list_entries(lines: DataFrame) -> DataFrame:
    """One row per list entry: list_name, code, label and the entry's line_no.

    A line starts inside a comment when the last comment marker on the lines
    above it opens one.  Entries belong to the latest ``value`` line above.
    """
    line = F.col("__line")
    last_open = _last_position(line, "*/")
    last_close = _last_position(line, "/*")
    marker = F.when((last_open == 0) & (last_close == 0), F.lit(None).cast("boolean")) \
        .otherwise(last_open > last_close)
    ordered = Window.orderBy("line_no")
    above = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = lines.select("line_no", F.col("line").alias("__line")) \
        .withColumn("__marker", marker)
    inside = F.coalesce(F.last("__marker", ignorenulls=True).over(above), F.lit(False))
    text = marked.select("line_no", "__line", inside.alias("__inside")).select(
        "line_no", _outside_comments(line, F.col("__inside")).alias("__text"))
    block = F.when(F.col("__text").rlike(BLOCK_PATTERN),
                   F.regexp_extract("__text", BLOCK_PATTERN, 1))
    framed = text.select(
        "line_no", F.col("__text").rlike(ENTRY_PATTERN).alias("__is_entry"),
        F.regexp_extract("__text", ENTRY_PATTERN, 1).alias("__code"),
        F.regexp_extract("__text", ENTRY_PATTERN, 2).alias("__label"),
        F.last(block, ignorenulls=True).over(upto).alias("list_name"))
    entries = framed.where(F.col("__is_entry") & F.col("list_name").isNotNull())
    code = F.trim(F.regexp_replace("__code", "'", ""))
    label = F.trim(F.replace(F.col("__label"), F.lit("''"), F.lit("'")))
    return entries.select("list_name", code.alias("code"), label.alias("label"),
                          F.col("line_no").cast("bigint"))


def latest_entries(entries: DataFrame, list_name: str, as_int: bool = False) -> DataFrame:
    """Entries of one list, one per code: the entry with the larger line_no wins."""
    code = F.col("code").try_cast("int") if as_int else F.col("code")
    chosen = (entries.where(F.col("list_name") == list_name)
              .select(code.alias("code"), "label", "line_no")
              .where(F.col("code").isNotNull())
              .groupBy("code").agg(F.max_by("label", "line_no").alias("label")))
    return sized_broadcast(chosen)


def _labelled(df: DataFrame, codes: DataFrame, source: str, name: str) -> DataFrame:
    renamed = codes.select(F.col("code").alias(f"__{name}_code"),
                           F.col("label").alias(name))
    return df.join(renamed, F.col(source) == F.col(f"__{name}_code"), "left") \
        .drop(f"__{name}_code")


def _status(code: Column, label: Column, prefixes: list[tuple[str, str]]) -> Column:
    out = F.when(code.isNull(), "missing").when(label.isNull(), "unknown")
    for prefix, status in prefixes:
        out = out.when(label.startswith(prefix), status)
    return out.otherwise("valid")


def decode_codes(staged: DataFrame, entries: DataFrame) -> DataFrame:
    """Labels of each staged arrival's codes, with residence and port status.

    Country and mode codes compare as integers, port and state codes as exact
    text.  A listed-nowhere state code takes the label of code 99.
    """
    countries = latest_entries(entries, COUNTRY_LIST, as_int=True)
    ports = latest_entries(entries, PORT_LIST)
    modes = latest_entries(entries, MODE_LIST, as_int=True)
    states = latest_entries(entries, STATE_LIST)
    other_state = states.where(F.col("code") == OTHER_STATE_CODE).select(
        F.col("label").alias("__other_state"))
    df = staged.select("cicid", "i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa")
    df = _labelled(df, countries, "i94cit", "birth_country")
    df = _labelled(df, countries, "i94res", "residence_country")
    df = _labelled(df, ports, "i94port", "port")
    df = _labelled(df, modes, "i94mode", "mode")
    df = _labelled(df, states, "i94addr", "__state")
    # A global aggregate is exactly one row (null without a code 99 entry).
    df = df.crossJoin(F.broadcast(other_state.agg(F.max("__other_state").alias("__other_state"))))
    state = F.when(F.col("i94addr").isNotNull(),
                   F.coalesce(F.col("__state"), F.col("__other_state")))
    visa = F.create_map(*[F.lit(x) for kv in VISA_CATEGORIES.items() for x in kv])
    residence_status = _status(F.col("i94res"), F.col("residence_country"),
                               [("INVALID", "invalid"), ("No Country Code", "no_code")])
    port_status = _status(F.col("i94port"), F.col("port"),
                          [("Collapsed", "collapsed"), ("No PORT Code", "no_code")])
    return df.select("cicid", "birth_country", "residence_country",
                     residence_status.alias("residence_status"), "port",
                     port_status.alias("port_status"), "mode", state.alias("state"),
                     visa[F.col("i94visa")].alias("visa_category"))


QUARANTINE_COLUMNS = ["cicid", "i94mon", "i94port", "i94res", "i94addr", "arrdate",
                      "depdate", "i94bir"]


def quarantine_reasons(staged: DataFrame, entries: DataFrame) -> DataFrame:
    """Staged rows with the sorted names of the validation rules they fail."""
    ports = latest_entries(entries, PORT_LIST).select(F.col("code").alias("__port"))
    countries = latest_entries(entries, COUNTRY_LIST, as_int=True).select(
        F.col("code").alias("__res"))
    states = latest_entries(entries, STATE_LIST).select(F.col("code").alias("__addr"))
    df = staged.join(ports, F.col("i94port") == F.col("__port"), "left") \
        .join(countries, F.col("i94res") == F.col("__res"), "left") \
        .join(states, F.col("i94addr") == F.col("__addr"), "left")
    rules = [
        ("missing_cicid", F.col("cicid").isNull()),
        ("unknown_port", F.col("__port").isNull()),
        ("unknown_residence", F.col("__res").isNull()),
        ("unknown_state", F.col("i94addr").isNotNull() & F.col("__addr").isNull()),
        ("negative_age", F.col("i94bir") < 0),
        ("departure_before_arrival", F.col("depdate") < F.col("arrdate")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(
        *[F.when(test, F.lit(name)) for name, test in rules])))
    return df.select(*staged.columns, reasons.alias("reasons"))


def arrivals_quarantine(staged: DataFrame, entries: DataFrame, root: str) -> DataFrame:
    """Store passing rows as ``clean_arrivals`` and failing rows as ``quarantine``.

    The checked rows (with their failed rule names) are stored once as
    ``checked_arrivals``; both tables are split from that stored table.
    Returns the stored quarantine rows.
    """
    spark = staged.sparkSession
    write_table(quarantine_reasons(staged, entries), root, "checked_arrivals")
    checked = read_table(spark, root, "checked_arrivals")
    failing = F.size("reasons") > 0
    write_table(checked.where(~failing).drop("reasons"), root, "clean_arrivals")
    write_table(checked.where(failing).select(*QUARANTINE_COLUMNS, "reasons"), root, "quarantine")
    return read_table(spark, root, "quarantine")


def port_airport_match(staged: DataFrame, airports: DataFrame, entries: DataFrame) -> DataFrame:
    """Per port code used by arrivals: arrivals, and whether it is a listed port,
    an airport ident and an airport IATA code.

    The ports are aggregated first; the airport side is reduced to the ports
    it matches with a semi join against the broadcast port list, so the large
    airport listing is never shuffled.
    """
    counts = staged.groupBy("i94port").agg(F.count(F.lit(1)).cast("bigint").alias("arrivals"))
    keys = sized_broadcast(counts.select(F.col("i94port").alias("__p")).where(
        F.col("__p").isNotNull()))

    def hits(column: str, flag: str) -> DataFrame:
        found = airports.select(F.col(column).alias("__p")).join(keys, "__p", "left_semi")
        return found.distinct().select(F.col("__p").alias(f"__{flag}"), F.lit(True).alias(flag))

    listed = latest_entries(entries, PORT_LIST).select(
        F.col("code").alias("__in_port_list"), F.lit(True).alias("in_port_list"))
    out = counts
    for table, flag in ((listed, "in_port_list"), (hits("ident", "airport_match"), "airport_match"),
                        (hits("iata_code", "iata_match"), "iata_match")):
        out = out.join(table, F.col("i94port") == F.col(f"__{flag}"), "left").drop(f"__{flag}")
    return out.select("i94port", "arrivals",
                      *[F.coalesce(F.col(f), F.lit(False)).alias(f)
                        for f in ("in_port_list", "airport_match", "iata_match")])


def stored_entries(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Parse the code-list lines, store them as ``code_list`` below ``root``, read back.

    Later lookups then start from a small stored table rather than from the
    ordered-window parse.
    """
    write_table(code_list_entries(read_raw(spark, source_dir, "label_lines")), root, "code_list")
    return read_table(spark, root, "code_list")


def code_list_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the code-list lines and store them as table ``code_list``."""
    return stored_entries(spark, source_dir, run_dir(spark, "codes"))


def stored_staged_arrivals(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Stage the raw arrivals, store them as ``staged_arrivals`` below ``root``, read back."""
    write_table(stage_arrivals(read_raw(spark, source_dir, "arrivals")), root, "staged_arrivals")
    return read_table(spark, root, "staged_arrivals")


def decode_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the staged arrivals and store them as table ``decoded_arrivals``."""
    root = run_dir(spark, "decoded")
    entries = stored_entries(spark, source_dir, root)
    staged = stored_staged_arrivals(spark, source_dir, root)
    write_table(decode_codes(staged, entries), root, "decoded_arrivals")
    return read_table(spark, root, "decoded_arrivals")


def arrivals_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "quarantine")
    entries = stored_entries(spark, source_dir, root)
    staged = stored_staged_arrivals(spark, source_dir, root)
    return arrivals_quarantine(staged, entries, root)


def port_airport_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "ports")
    entries = stored_entries(spark, source_dir, root)
    staged = stored_staged_arrivals(spark, source_dir, root)
    airports = stage_airports(read_raw(spark, source_dir, "airport_codes"))
    return port_airport_match(staged, airports, entries)


# Reference SQL (DuckDB) over the raw tables.

CODE_LIST_SQL = (Path(__file__).with_name("code_list_entries.sql")).read_text()

_LOOKUP_CTES = (
    ("entries", CODE_LIST_SQL),
    ("countries", "SELECT TRY_CAST(code AS INTEGER) AS code, arg_max(label, line_no) AS label "
                  "FROM entries WHERE list_name = 'i94cntyl' AND TRY_CAST(code AS INTEGER) "
                  "IS NOT NULL GROUP BY 1"),
    ("ports", "SELECT code, arg_max(label, line_no) AS label FROM entries "
              "WHERE list_name = '$i94prtl' GROUP BY 1"),
    ("modes", "SELECT TRY_CAST(code AS INTEGER) AS code, arg_max(label, line_no) AS label "
              "FROM entries WHERE list_name = 'i94model' AND TRY_CAST(code AS INTEGER) "
              "IS NOT NULL GROUP BY 1"),
    ("states", "SELECT code, arg_max(label, line_no) AS label FROM entries "
               "WHERE list_name = 'i94addrl' GROUP BY 1"),
)

DECODE_CODES_SQL = with_staging("""
SELECT a.cicid, bc.label AS birth_country, rc.label AS residence_country,
       CASE WHEN a.i94res IS NULL THEN 'missing' WHEN rc.label IS NULL THEN 'unknown'
            WHEN starts_with(rc.label, 'INVALID') THEN 'invalid'
            WHEN starts_with(rc.label, 'No Country Code') THEN 'no_code' ELSE 'valid' END
         AS residence_status,
       p.label AS port,
       CASE WHEN a.i94port IS NULL THEN 'missing' WHEN p.label IS NULL THEN 'unknown'
            WHEN starts_with(p.label, 'Collapsed') THEN 'collapsed'
            WHEN starts_with(p.label, 'No PORT Code') THEN 'no_code' ELSE 'valid' END
         AS port_status,
       m.label AS mode,
       CASE WHEN a.i94addr IS NOT NULL
            THEN coalesce(s.label, (SELECT label FROM states WHERE code = '99')) END AS state,
       CASE a.i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END
         AS visa_category
FROM staged_arrivals a
LEFT JOIN countries bc ON a.i94cit = bc.code
LEFT JOIN countries rc ON a.i94res = rc.code
LEFT JOIN ports p ON a.i94port = p.code
LEFT JOIN modes m ON a.i94mode = m.code
LEFT JOIN states s ON a.i94addr = s.code
""", *_LOOKUP_CTES)

ARRIVALS_QUARANTINE_SQL = with_staging("""
SELECT * FROM (
  SELECT a.cicid, a.i94mon, a.i94port, a.i94res, a.i94addr, a.arrdate, a.depdate, a.i94bir,
         list_sort(list_filter([
           CASE WHEN a.cicid IS NULL THEN 'missing_cicid' END,
           CASE WHEN p.code IS NULL THEN 'unknown_port' END,
           CASE WHEN c.code IS NULL THEN 'unknown_residence' END,
           CASE WHEN a.i94addr IS NOT NULL AND s.code IS NULL THEN 'unknown_state' END,
           CASE WHEN a.i94bir < 0 THEN 'negative_age' END,
           CASE WHEN a.depdate < a.arrdate THEN 'departure_before_arrival' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM staged_arrivals a
  LEFT JOIN ports p ON a.i94port = p.code
  LEFT JOIN countries c ON a.i94res = c.code
  LEFT JOIN states s ON a.i94addr = s.code) q
WHERE len(reasons) > 0
""", *_LOOKUP_CTES)

PORT_AIRPORT_MATCH_SQL = with_staging("""
SELECT a.i94port, a.arrivals,
       a.i94port IN (SELECT code FROM ports WHERE code IS NOT NULL) IS TRUE AS in_port_list,
       a.i94port IN (SELECT ident FROM staged_airports WHERE ident IS NOT NULL) IS TRUE
         AS airport_match,
       a.i94port IN (SELECT iata_code FROM staged_airports WHERE iata_code IS NOT NULL) IS TRUE
         AS iata_match
FROM (SELECT i94port, CAST(count(*) AS BIGINT) AS arrivals FROM staged_arrivals GROUP BY 1) a
""", *_LOOKUP_CTES)
