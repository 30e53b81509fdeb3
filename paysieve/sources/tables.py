"""Delta and Parquet tables with recoverable, idempotent writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, ClassVar, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.sources.files import HadoopDirectory

BUCKET = "bucket"
DEFAULT_BUCKETS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Internal Parquet columns hidden from readers: the append's idempotency key, and whether the row was later rewritten.
_RECEIPT, _REWRITTEN = "_receipt", "_rewritten"

# The partition column and bucket values, as strings, that identify one partition directory.
PartitionValues = tuple[str | None, ...]
# Partition column values or PartitionValues tuples. None selects the whole table.
Partitions = Collection[Any] | None
Transform = Callable[[DataFrame], DataFrame]


class SchemaConflictError(ValueError):
    """A write would change the type of an existing column, or the table's partitioning."""


class WriteConflictError(RuntimeError):
    """A concurrent job modified the rows being rewritten. The rewrite is safe to retry."""


class IdempotencyKey(NamedTuple):
    """Identifies a write so that a table can detect replays."""

    writer: str
    number: int = 0


class Table(ABC):
    """A table at ``path``, partitioned by a column, by a hash of the keys in ``bucket_by``, or by both.

    Bucketing keeps a merge from rewriting unrelated rows. Choose the bucket count for the table's
    expected size.
    """

    # Spark configuration required at session startup.
    session_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.bucket_by = list(bucket_by)
        self.buckets = buckets if bucket_by else 1

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""

    @abstractmethod
    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream appended rows. Rewrites are skipped, so let the stream catch up before rewriting."""

    @abstractmethod
    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append rows once per idempotency key. New columns extend the schema; type changes are rejected."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows and the schema."""

    @abstractmethod
    def rewrite(
        self,
        transform: Transform,
        partitions: Partitions = None,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Rewrite the given partitions with ``transform``, once per idempotency key. Other partitions are not read."""

    def recover(self) -> None:
        """Complete any interrupted writes. Call this before a read-modify-write."""

    def missing_settings(self) -> list[str]:
        """Return the required settings that are missing from the Spark session."""
        required = self.session_settings.items()
        return [
            f"{name}={value}"
            for name, value in required
            if value not in (self.spark.conf.get(name, None) or "")
        ]

    @property
    def layout(self) -> list[str]:
        """The physical partition columns. Never empty, so that no write replaces the table's root directory."""
        if not self.partition_by:
            return [BUCKET]
        return [self.partition_by, BUCKET] if self.bucket_by else [self.partition_by]

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column if the table's layout uses it."""
        bucket = (
            F.pmod(F.hash(*self.bucket_by), F.lit(self.buckets))
            if self.bucket_by
            else F.lit(0)
        )
        return df.withColumn(BUCKET, bucket) if BUCKET in self.layout else df

    def parts_of(self, df: DataFrame) -> list[PartitionValues]:
        """Return the distinct partition values in ``df``, as strings to support dates outside Python's range."""
        values_df = self.placed(df).select(*self.layout).distinct()
        return list(
            map(
                tuple,
                values_df.select(
                    *(F.col(name).cast("string") for name in self.layout)
                ).collect(),
            )
        )

    def predicate(self, partitions: Collection[Any]) -> str:
        """Build a SQL predicate that selects exactly the given partitions."""

        def build_filter(
            keys: Collection[PartitionValues], columns: Sequence[str]
        ) -> str:
            column, conditions = f"`{columns[0]}`", []
            if literals := sorted(
                _sql_literal(key[0])
                for key in keys
                if len(key) == 1 and key[0] is not None
            ):
                conditions.append(f"{column} IN ({', '.join(literals)})")
            if (None,) in keys:
                conditions.append(f"{column} IS NULL")
            for value in sorted({key[0] for key in keys if len(key) > 1}, key=str):
                nested_filter = build_filter(
                    [key[1:] for key in keys if key[0] == value], columns[1:]
                )
                conditions.append(
                    f"{column} <=> {_sql_literal(value)} AND ({nested_filter})"
                )
            return " OR ".join(conditions) or "false"

        return build_filter(_normalize_partitions(partitions), self.layout)


class ParquetTable(Table):
    """A partitioned Parquet table that uses Spark's built-in writers. Any Parquet reader sees exactly the current rows.

    A rewrite writes its result to a hidden staging directory, then overwrites the target partitions
    from there. If it fails between the two steps, the next writer completes it. Only one writer is
    supported at a time; a rewrite aborts if it detects a concurrent write.
    """

    def __init__(self, *args: Any, **kwargs: Any) -> None:
        super().__init__(*args, **kwargs)
        self._folder = HadoopDirectory(self.spark, self.path)
        self._last_appended: IdempotencyKey | None = None
        if metadata := self._note():
            requested_layout = [self.partition_by, self.bucket_by, self.buckets]
            if requested_layout not in ([None, [], 1], metadata["layout"]):
                raise SchemaConflictError(
                    f"{self.path} is not partitioned by {self.layout}"
                )
            self.partition_by, self.bucket_by, self.buckets = metadata["layout"]

    def exists(self) -> bool:
        return self._note() is not None

    def read(self, partitions: Partitions = None) -> DataFrame:
        return self._scan(self._folder, partitions).drop(BUCKET, _RECEIPT, _REWRITTEN)

    def stream(self) -> DataFrame:
        columns = [
            column
            for column in self._schema()
            if column.name not in (*self.layout, _RECEIPT, _REWRITTEN)
        ]
        reader = self.spark.readStream.schema(
            StructType(columns).add(_REWRITTEN, "boolean")
        )
        return (
            reader.parquet(self.path, recursiveFileLookup=True)
            .filter(F.col(_REWRITTEN).isNull())
            .drop(_REWRITTEN)
        )

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        self.recover()
        previous_key, self._last_appended = self._last_appended, None
        if idempotency_key:
            write_id = f"{idempotency_key.writer}/{idempotency_key.number}"
            # An append that directly follows this writer's previous one cannot be a replay, so skip the table scan.
            may_be_replay = (
                previous_key != (idempotency_key.writer, idempotency_key.number - 1)
                and self.exists()
            )
            if may_be_replay and self._settle_earlier_attempt(
                F.col(_RECEIPT).eqNullSafe(write_id), df
            ):
                return
            df = df.withColumn(_RECEIPT, F.lit(write_id))
        df = self.placed(df)
        self._declare(
            _merge_schemas(self._schema(), df.schema) if self.exists() else df.schema
        )
        self._write(df, "append")
        self._last_appended = idempotency_key

    def overwrite(self, df: DataFrame) -> None:
        if self.exists():
            self._replace(lambda existing_df: df, None, None, StructType())
        else:
            self.append(df)

    def rewrite(
        self,
        transform: Transform,
        partitions: Partitions = None,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        self.recover()
        version_file = idempotency_key and f"_rewrites/{idempotency_key.writer}"
        if not (
            version_file
            and self._folder.exists(version_file)
            and int(self._folder.read_text(version_file)) >= idempotency_key.number
        ):
            self._replace(transform, partitions, idempotency_key, self._schema())

    def recover(self) -> None:
        for staging_dir in map(self._folder.subfolder, self._folder.names("_staged-*")):
            if staging_dir.exists("_plan.json") and not staging_dir.exists("_finished"):
                self._swap_in(staging_dir)
                staging_dir.create_text("_finished", "")
        if self._folder.exists("_temporary") and self.exists():
            # Spark's next append would commit files left by a killed one. Trigger that now, before replay detection.
            self._write(self._no_rows(self._schema()), "append")

    def files(self) -> DataFrame:
        """Return one row per data file with its ``path``, ``length`` and partition columns."""
        schema = StructType.fromDDL(
            "path string, modificationTime timestamp, length long, content binary"
        )
        schema = StructType([*schema, *(self._schema()[name] for name in self.layout)])
        return self._scan(self._folder, None, schema, "binaryFile").drop(
            "modificationTime", "content"
        )

    def leftovers(self) -> list[str]:
        """List staging directories orphaned by interrupted jobs. After recovery, they hold only redundant copies."""
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("{_staged-*,.spark-staging-*}")
        ]

    def _settle_earlier_attempt(self, attempt_filter: Column, df: DataFrame) -> bool:
        """Return whether a previous attempt wrote all the rows. A partial write is rolled back."""
        if _RECEIPT not in self._schema().names:
            return False
        written_df = self._scan(self._folder, None).filter(attempt_filter)
        written_count = written_df.count()
        if written_count and written_count != df.count():
            self.rewrite(
                lambda existing_df: existing_df.filter(~attempt_filter),
                self.parts_of(written_df),
            )
            return False
        return written_count > 0

    def _replace(
        self,
        transform: Transform,
        partitions: Partitions,
        idempotency_key: IdempotencyKey | None,
        base_schema: StructType,
    ) -> None:
        self.recover()
        existing_df = self._scan(self._folder, partitions)
        result_df = self.placed(
            transform(existing_df.drop(BUCKET, _REWRITTEN))
        ).withColumn(_REWRITTEN, F.lit(True))
        plan = {
            "schema": _merge_schemas(base_schema, result_df.schema).jsonValue(),
            "replaces": self._folders(self._folder, partitions),
            "receipt": idempotency_key,
        }
        with self._folder.scratch("_staged", kept_once="_plan.json") as staging_dir:
            result_df.write.parquet(staging_dir.path, partitionBy=self.layout)
            if self._folders(staging_dir, None) != self._folders(
                staging_dir, partitions
            ):
                raise ValueError(
                    "a rewrite must keep its rows within its own partitions"
                )
            if set(existing_df.inputFiles()) != set(
                self._scan(self._folder, partitions).inputFiles()
            ):
                raise WriteConflictError(
                    f"{self.path} was changed by another job meanwhile"
                )
            staging_dir.create_text("_plan.json", json.dumps(plan))
            self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: HadoopDirectory) -> None:
        plan = json.loads(staging_dir.read_text("_plan.json"))
        schema = StructType.fromJson(plan["schema"])
        self._declare(schema)
        self._write(self._scan(staging_dir, None), "overwrite")
        for stale_partition in set(plan["replaces"]).difference(
            self._folders(staging_dir, None)
        ):
            self._no_rows(schema).drop(*self.layout).write.parquet(
                f"{self.path}/{stale_partition}", mode="overwrite"
            )
        if plan["receipt"]:
            writer, version = plan["receipt"]
            self._folder.write_text(f"_rewrites/{writer}", str(version))

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, self.layout
        )

    def _note(self) -> dict[str, Any] | None:
        """Read the latest schema and layout from a sidecar file, which avoids reading every Parquet footer."""
        latest_file = self._folder.last_name("_schema/*.json")
        return (
            json.loads(self._folder.read_text(f"_schema/{latest_file}"))
            if latest_file
            else None
        )

    def _schema(self) -> StructType:
        if not (metadata := self._note()):
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(metadata["schema"])

    def _declare(self, schema: StructType) -> None:
        metadata = self._note()
        if not metadata and self._folder.last_name("[^_.]*"):
            raise FileExistsError(
                f"{self.path} holds files that are not a table of paysieve"
            )
        if (
            not metadata
            or StructType.fromJson(metadata["schema"]).simpleString()
            != schema.simpleString()
        ):
            version = metadata["number"] + 1 if metadata else 1
            layout = [self.partition_by, self.bucket_by, self.buckets]
            new_metadata = {
                "number": version,
                "schema": schema.jsonValue(),
                "layout": layout,
            }
            self._folder.create_text(
                f"_schema/{version:06d}.json", json.dumps(new_metadata)
            )

    def _folders(self, root: HadoopDirectory, partitions: Partitions) -> list[str]:
        def is_selected(directory: str) -> bool:
            values = (
                unquote(segment.partition("=")[2]) for segment in directory.split("/")
            )
            key = tuple(None if value == _NULL_PARTITION else value for value in values)
            return key in selected_keys or key[:1] in selected_keys

        selected_keys = _normalize_partitions(partitions or ())
        partition_dirs = root.names("/".join(f"{name}=*" for name in self.layout))
        return (
            partition_dirs
            if partitions is None
            else list(filter(is_selected, partition_dirs))
        )

    def _scan(
        self,
        root: HadoopDirectory,
        partitions: Partitions,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Scan only the selected partition directories, since listing a large table takes longer than reading them."""
        schema = schema or self._schema()
        paths = [
            f"{root.path}/{directory}" for directory in self._folders(root, partitions)
        ]
        if not paths:
            return self._no_rows(schema)
        return self.spark.read.load(
            paths, file_format, schema, basePath=root.path
        ).selectExpr(*map(_quote_identifier, schema.names))

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(0).select(*null_columns).filter(F.lit(False))


class DeltaTable(Table):
    """A Delta Lake table that supports concurrent writers. Requires the Delta package in the Spark session."""

    session_settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }

    def exists(self) -> bool:
        return (
            HadoopDirectory(self.spark, self.path).last_name("_delta_log/*.json")
            is not None
        )

    def read(self, partitions: Partitions = None) -> DataFrame:
        df = self.spark.read.format("delta").load(self.path)
        return (
            df if partitions is None else df.filter(self.predicate(partitions))
        ).drop(BUCKET)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("delta").option("skipChangeCommits", True)
        return reader.load(self.path).drop(*self.layout)

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        self._writer(df, idempotency_key).save(
            self.path, mode="append", mergeSchema=True
        )

    def overwrite(self, df: DataFrame) -> None:
        self._writer(df, None).save(self.path, mode="overwrite", overwriteSchema=True)

    def rewrite(
        self,
        transform: Transform,
        partitions: Partitions = None,
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        options = (
            {} if partitions is None else {"replaceWhere": self.predicate(partitions)}
        )
        result_df = transform(self.read(partitions))
        self._writer(result_df, idempotency_key).save(
            self.path, mode="overwrite", mergeSchema=True, **options
        )

    def missing_settings(self) -> list[str]:
        try:
            self.read()
        except (Py4JJavaError, PySparkException) as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error):
                return [
                    "the package io.delta:delta-spark for this version of Spark",
                    *super().missing_settings(),
                ]
        return super().missing_settings()

    def _writer(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None
    ) -> DataFrameWriter:
        writer = self.placed(df).write.partitionBy(*self.layout).format("delta")
        return (
            writer.options(
                txnAppId=idempotency_key.writer, txnVersion=idempotency_key.number
            )
            if idempotency_key
            else writer
        )


TABLE_FORMATS: dict[str, type[Table]] = {"parquet": ParquetTable, "delta": DeltaTable}


def check_table_requirements(*tables: Table) -> None:
    """Raise an error listing any settings or packages that the tables require but the Spark session lacks."""
    if missing := dict.fromkeys(
        setting for table in tables for setting in table.missing_settings()
    ):
        raise RuntimeError(f"the table format needs {'; '.join(missing)}")


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows for well-sized output files: small partitions get one task, and large ones are split."""
    if not table.partition_by and not table.bucket_by:
        return df.hint("rebalance")
    return table.placed(df).hint("rebalance", *table.layout)


def _normalize_partitions(partitions: Collection[Any]) -> set[PartitionValues]:
    keys = (
        partition if isinstance(partition, tuple) else (partition,)
        for partition in partitions
    )
    return {
        tuple(None if value is None else str(value) for value in key) for key in keys
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        new_type = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), new_type) != new_type:
            raise SchemaConflictError(
                f"column {column.name} is {existing_types[column.name.lower()]}, not {new_type}"
            )
    return StructType(
        [
            *existing,
            *(
                column
                for column in incoming
                if column.name.lower() not in existing_types
            ),
        ]
    )
