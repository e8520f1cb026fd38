"""SAS extract files (sas7bdat or XPORT) as a Spark data source.

One input partition per file: the driver only lists the files, and each
executor task opens its file and decodes it with pandas in bounded chunks,
handing Arrow batches to Spark.  Many monthly extracts are therefore read in
parallel, and no file passes through the driver.  Files are opened through
``pyarrow.fs``, so local, HDFS and object-store paths work alike.

SAS stores missing text as blanks, so empty text becomes null; numbers stay
doubles unless the schema asks for an integer type (then whole values are
cast and NaN becomes null).
"""

from __future__ import annotations

import fnmatch
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from starmart.session import table_path
from starmart.sources.raw import RAW_SCHEMAS

FORMAT_NAME = "sas_extract"


def list_extract_files(location: str, pattern: str = "*") -> list[str]:
    """Files at ``location`` (a file, or a folder filtered by ``pattern``), sorted."""
    import pyarrow.fs as pafs
    fs, path = pafs.FileSystem.from_uri(location) if "://" in location else \
        (pafs.LocalFileSystem(), location)
    info = fs.get_file_info(path)
    prefix = location[: len(location) - len(path)] if "://" in location else ""
    if info.type == pafs.FileType.File:
        return [location]
    found = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    names = [f.path for f in found if f.type == pafs.FileType.File
             and fnmatch.fnmatch(f.base_name, pattern)]
    return sorted(prefix + n for n in names)


@dataclass
class ExtractFile(InputPartition):
    """One extract file, read by one task."""

    path: str


class SasExtractReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.paths = json.loads(options["paths"])
        self.sas_format = options.get("sasFormat") or None
        self.encoding = options.get("encoding", "latin-1")
        self.chunk_rows = int(options.get("chunkRows", "100000"))

    def partitions(self):
        return [ExtractFile(p) for p in self.paths]

    def read(self, partition: ExtractFile):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(self.schema)
        if "://" in partition.path:
            fs, path = pafs.FileSystem.from_uri(partition.path)
            handle = fs.open_input_file(path)
        else:
            handle = open(partition.path, "rb")
        with handle:
            fmt = self.sas_format or ("xport" if partition.path.lower().endswith(".xpt")
                                      else "sas7bdat")
            chunks = pd.read_sas(handle, format=fmt, chunksize=self.chunk_rows,
                                 encoding=self.encoding)
            for chunk in chunks:
                yield pa.RecordBatch.from_pandas(
                    _conform_chunk(chunk, self.schema), schema=arrow_schema,
                    preserve_index=False)


def _conform_chunk(chunk, schema: StructType):
    """A decoded chunk with the schema's columns (matched case-insensitively)."""
    import numpy as np
    import pandas as pd

    by_lower = {str(c).lower(): c for c in chunk.columns}
    out = {}
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        kind = field.dataType.simpleString()
        if source is None:
            out[field.name] = pd.Series([None] * len(chunk), dtype=object)
            continue
        values = chunk[source]
        if kind == "string":
            text = values.astype(object).where(values.notna(), None)
            out[field.name] = text.map(lambda v: None if v is None or v == "" else str(v))
        elif kind in ("bigint", "int"):
            numbers = pd.to_numeric(values, errors="coerce").astype("float64")
            whole = np.trunc(numbers).where(np.isfinite(numbers))
            out[field.name] = whole.astype("Int64" if kind == "bigint" else "Int32")
        else:
            out[field.name] = pd.to_numeric(values, errors="coerce").astype("float64")
    return pd.DataFrame(out)


class SasExtractDataSource(DataSource):
    """``spark.read.format("sas_extract")``: SAS extract files, one task per file."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return self.options.get("schema", RAW_SCHEMAS["arrivals"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SasExtractReader(schema, self.options)


def read_sas_extracts(spark: SparkSession, location: str, pattern: str = "*",
                      schema: str = RAW_SCHEMAS["arrivals"], sas_format: str | None = None,
                      encoding: str = "latin-1") -> DataFrame:
    """Read every SAS extract file at ``location`` into the raw arrivals schema."""
    spark.dataSource.register(SasExtractDataSource)
    paths = list_extract_files(location, pattern)
    reader = (spark.read.format(FORMAT_NAME).schema(schema)
              .option("paths", json.dumps(paths)).option("encoding", encoding))
    if sas_format:
        reader = reader.option("sasFormat", sas_format)
    return reader.load()


def decode_extracts(extracts: DataFrame, schema: str = RAW_SCHEMAS["arrivals"]) -> DataFrame:
    """The records of sas7bdat files kept in a table, in the raw arrivals schema.

    ``extracts`` has one row per file, with its bytes in ``content``.  Columns are
    matched by name in any case and order; missing ones are null and further
    ones are left out.  Text is decoded as the header of its file states and
    keeps leading blanks; blank text is null.
    """
    declared = StructType.fromDDL(schema)

    def decode(batches):
        import io

        import pandas as pd
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(declared)
        for batch in batches:
            for content in batch.column("content"):
                for chunk in pd.read_sas(io.BytesIO(content.as_py()), format="sas7bdat",
                                         encoding="infer", chunksize=100_000):
                    yield pa.RecordBatch.from_pandas(_conform_chunk(chunk, declared),
                                                     schema=arrow_schema, preserve_index=False)

    files = extracts.where("content IS NOT NULL").select("file_name", "content")
    parts = int(extracts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file_name").select("content").mapInArrow(decode, schema)


def sas_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of the stored SAS extract files."""
    return decode_extracts(spark.read.parquet(table_path(source_dir, "sas_extracts.parquet")))
