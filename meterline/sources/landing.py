"""Landing data: raw monthly trip records and the landing-folder manifest.

Two forms of landing data are supported:

* **Landed tables** – one Parquet table per service holding every delivered
  row, with a ``file_name`` column naming the monthly file it arrived in, plus
  a ``landing_files`` manifest of deliveries (name, month, time, checksum).
* **Monthly files** – a folder of ``{service}_tripdata_{YYYY-MM}.parquet``
  files as published, whose column names and types drift between months.

Either way a run reads only the monthly files its window and services name
(month pruning); for landed tables the file list becomes an ``IN`` filter that
Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import FILE_MONTH_PATTERN, SERVICES

#: What Spark says of a file without a valid Parquet footer.
UNREADABLE = re.compile("CANNOT_READ_FILE_FOOTER|FAILED_READ_FILE|is not a Parquet file|UNABLE_TO_INFER_SCHEMA")

def latest_deliveries(landing_files: DataFrame) -> DataFrame:
    """The latest delivery of each file name: ``file_name, taxi_type, file_month, landed_at, checksum_ok``."""
    latest = F.max(F.struct("landed_at", "checksum_ok", "taxi_type", "file_month", "size_bytes"))
    return (
        landing_files.groupBy("file_name")
        .agg(latest.alias("d"))
        .select(
            "file_name",
            F.col("d.taxi_type").alias("taxi_type"),
            F.col("d.file_month").alias("file_month"),
            F.col("d.landed_at").alias("landed_at"),
            F.col("d.checksum_ok").alias("checksum_ok"),
        )
    )


def available_files(landing_files: DataFrame) -> DataFrame:
    """File names whose latest delivery passed its checksum (one column, ``file_name``)."""
    return latest_deliveries(landing_files).where(F.col("checksum_ok")).select("file_name")


def by_delivery(rows: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    """Trip rows whose monthly file ``deliveries`` holds too (``left_semi``), or doesn't hold (``left_anti``).

    The names are one row per monthly file and go to every task: dealt out by
    file name, all trips of a month would meet in one.
    """
    return rows.join(F.broadcast(deliveries.select("file_name").distinct()), "file_name", how)


@dataclass
class LandedTables:
    """Landing data held as one table per service plus a delivery manifest.

    ``paths`` maps ``yellow`` and ``green`` to trip tables; ``manifest_path``
    points at the ``landing_files`` table. ``source_base`` prefixes the
    ``source_url`` recorded on ingested rows.
    """

    spark: SparkSession
    paths: dict[str, str]
    manifest_path: str | None
    source_base: str
    _available: dict[str, bool] = field(default_factory=dict, init=False, repr=False)
    _schemas: dict[str, T.StructType] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "LandedTables":
        folder = folder.rstrip("/")
        return cls(
            spark,
            {s: f"{folder}/{s}_tripdata.parquet" for s in SERVICES},
            f"{folder}/landing_files.parquet",
            folder,
        )

    def raw(self, service: str) -> DataFrame:
        """Every delivered row of a service, in its delivered layout.

        The layout is inferred once; later reads pass it explicitly, so they
        list the table's files afresh without opening a footer.
        """
        path = self.paths[service]
        if service not in self._schemas:
            self._schemas[service] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[service]).parquet(path)

    def manifest(self) -> DataFrame:
        if self.manifest_path is None:
            raise ValueError("these landing tables have no manifest")
        return self.spark.read.parquet(self.manifest_path)

    def available_among(self, file_names: Sequence[str]) -> list[str]:
        """The named files whose latest delivery passed its checksum, in the given order.

        Only the named files' deliveries are looked up; answers are kept, so
        repeated runs over a month ask once.
        """
        asked = [n for n in file_names if n not in self._available]
        if asked:
            deliveries = self.manifest().where(F.col("file_name").isin(asked))
            found = {r.file_name for r in available_files(deliveries).collect()}
            self._available.update({n: n in found for n in asked})
        return [n for n in file_names if self._available[n]]

    def damaged_among(self, file_names: Sequence[str]) -> list[str]:
        """None: a landed table holds many files' rows, so damage in it is no single file's."""
        return []

    def files(self, service: str, file_names: Sequence[str]) -> DataFrame:
        """Rows of the named monthly files, in the delivered layout."""
        return self.raw(service).where(F.col("file_name").isin(list(file_names)))

    def frames(self, service: str, file_names: Sequence[str]) -> list[DataFrame]:
        """The named files' rows as one frame (one layout per landed table)."""
        return [self.files(service, file_names)]

    def source_url(self, file_name_col) -> F.Column:
        return F.concat(F.lit(self.source_base + "/"), file_name_col)


@dataclass
class EarlierDeliveries(LandedTables):
    """Landed tables as they stood before some files were delivered again.

    ``superseded`` maps a service to the rows of the earlier deliveries; they
    take the place of all rows that the same files hold now.
    """

    superseded: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, service: str) -> DataFrame:
        rows = super().raw(service)
        earlier = self.superseded.get(service)
        if earlier is None:
            return rows
        return by_delivery(rows, earlier, "left_anti").unionByName(earlier)


@dataclass
class MonthlyFiles:
    """Landing data as published monthly Parquet files in one folder.

    A file is available when it exists and its footer can be read, until damage
    further inside is found (see ``damaged_among``). Files whose
    column types differ are read in separate groups, each with its own schema,
    so drift between months never fails a read; the groups are harmonised
    before they are combined.
    """

    spark: SparkSession
    folder: str
    _schemas: dict[str, T.StructType | None] = field(default_factory=dict, init=False, repr=False)

    def _path(self, file_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{file_name}"

    def _schema_of(self, file_name: str) -> T.StructType | None:
        """The file's layout; None if it is missing or isn't a readable Parquet file. Other errors are raised."""
        if file_name not in self._schemas:
            try:
                self._schemas[file_name] = self.spark.read.parquet(self._path(file_name)).schema
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._schemas[file_name] = None
            except (PySparkException, Py4JJavaError) as error:
                if not UNREADABLE.search(str(error)):
                    raise
                self._schemas[file_name] = None
        return self._schemas[file_name]

    def available_among(self, file_names: Sequence[str]) -> list[str]:
        """The named files that exist and whose footer can be read."""
        return [n for n in file_names if self._schema_of(n) is not None]

    def damaged_among(self, file_names: Sequence[str]) -> list[str]:
        """Those of the named files of which not all rows can be read; they count as unavailable from now on.

        Every file's rows are counted twice: by its footer, and by reading all
        its columns, which ends early at damage.
        """
        damaged = []
        for schema, names in self.file_groups(file_names):
            rows = self.spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*[self._path(n) for n in names])
            file = F.col("_metadata.file_path").alias("file")
            listed = dict(rows.select(file).groupBy("file").count().collect())
            whole = F.max(F.xxhash64(*(F.col(f"`{c}`") for c in schema.names)))  # needs every value
            read = {r.file: r.n for r in rows.select(file, "*").groupBy("file").agg(F.count("*").alias("n"), whole).collect()}
            short = [path for path, n in listed.items() if read.get(path, 0) < n]
            damaged += [n for n in names if any(self._path(n).rpartition("/")[2] in path.split("/") for path in short)]
        self._schemas.update(dict.fromkeys(damaged))
        return damaged

    def frames(self, service: str, file_names: Sequence[str]) -> list[DataFrame]:
        """One frame per distinct file schema among the named files."""
        return [self.read_group(schema, names) for schema, names in self.file_groups(file_names)]

    def source_url(self, file_name_col) -> F.Column:
        return F.concat(F.lit(self.folder.rstrip("/") + "/"), file_name_col)

    def file_groups(self, file_names: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
        """Readable files grouped by identical schema; unreadable or missing files are left out."""
        groups: dict[str, tuple[T.StructType, list[str]]] = {}
        for name in file_names:
            schema = self._schema_of(name)
            if schema is None:
                continue
            groups.setdefault(schema.json(), (schema, []))[1].append(name)
        return list(groups.values())

    def read_group(self, schema: T.StructType, file_names: Sequence[str]) -> DataFrame:
        """Rows of one schema group, with ``file_name`` and ``source_url`` from the file path."""
        df = self.spark.read.schema(schema).parquet(*[self._path(n) for n in file_names])
        return df.withColumn("file_name", F.col("_metadata.file_name")).withColumn(
            "_source_url", F.col("_metadata.file_path")
        )


@dataclass
class NamedFiles(MonthlyFiles):
    """Monthly files of which some are stored under other paths, as ``paths`` says by file name."""

    paths: dict[str, str] = field(default_factory=dict)

    def _path(self, file_name: str) -> str:
        return self.paths.get(file_name) or super()._path(file_name)

    def frames(self, service: str, file_names: Sequence[str]) -> list[DataFrame]:
        """One frame per named file, in its own layout."""
        return [
            self.spark.read.parquet(self._path(name))
            .withColumn("file_name", F.lit(name))
            .withColumn("_source_url", F.lit(self._path(name)))
            for name in file_names
        ]


def file_month(file_name_col) -> F.Column:
    """``YYYY-MM`` named in a monthly file name."""
    return F.regexp_extract(file_name_col, FILE_MONTH_PATTERN, 1)
