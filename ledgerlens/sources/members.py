"""A Spark data source that reads landed ZIP archives member by member.

The archives' directories are read once, where the query is planned; each
wanted member then becomes a partition of its own. A task seeks to its member
and streams it, so no row, task or message ever holds an archive, whatever its
size. Archives lie in any store that pyarrow opens by address (local and shared
folders, HDFS, S3, Google Cloud Storage). For archives kept as rows of a table see
:mod:`ledgerlens.sources.archives`, whose steps from blocks of lines on are shared.
"""

from __future__ import annotations

import json
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.sources import archives
from ledgerlens.sources.storage import materialise

_SCHEMA = archives.BLOCKS.remove(archives.BLOCKS.get_field_index("archive_id"))


@dataclass
class Member(InputPartition):
    """One member of one archive; ``problem`` tells why an archive has none."""

    archive: str
    landed_at: datetime
    entry: str | None = None
    problem: str | None = None


def _archives_at(address: str) -> Iterator[tuple[str, datetime]]:
    """Address and landing time of the archive at ``address``, or of all ZIP files in that folder."""
    store, path = fs.FileSystem.from_uri(address)
    prefix = address.removesuffix("/").removesuffix(path.removesuffix("/"))
    given = store.get_file_info(path)
    if given.type == fs.FileType.NotFound:
        raise FileNotFoundError(address)
    found = [given] if given.is_file else store.get_file_info(fs.FileSelector(path))
    for info in sorted(found, key=lambda info: info.path):
        if info.is_file and (info is given or info.path.endswith(".zip")):
            yield prefix + info.path, info.mtime or datetime.fromtimestamp(0, timezone.utc)


def _open(address: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


class MemberReader(DataSourceReader):
    """Plans a partition per wanted member and reads each as blocks of lines."""

    def __init__(self, addresses: list[str], wanted: str):
        self.addresses, self.wanted = addresses, wanted

    def partitions(self) -> list[InputPartition]:
        planned: list[InputPartition] = []
        for address in self.addresses:
            for archive, landed_at in _archives_at(address):
                try:
                    with _open(archive) as file, zipfile.ZipFile(file) as opened:
                        names = opened.namelist()
                except archives.DAMAGED as error:
                    planned.append(Member(archive, landed_at, problem=str(error)))
                    continue
                wanted = [name for name in names if re.fullmatch(self.wanted, name.rsplit("/", 1)[-1])]
                planned += [Member(archive, landed_at, name) for name in wanted]
        return planned or [Member("", datetime.fromtimestamp(0, timezone.utc))]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        same = {"archive": partition.archive, "landed_at": partition.landed_at}
        if partition.problem is not None:
            yield pa.RecordBatch.from_pylist([same | {"problem": partition.problem}], _SCHEMA)
        if partition.entry is None:
            return
        with _open(partition.archive) as file, zipfile.ZipFile(file) as opened:
            for row in archives.blocks_of_member(partition.entry.rsplit("/", 1)[-1], lambda: opened.open(partition.entry)):
                yield pa.RecordBatch.from_pylist([same | row], _SCHEMA)


class ArchiveMembers(DataSource):
    """``spark.read.format("archive_members")`` with ``paths`` (a JSON list) and ``members`` (a pattern of names)."""

    @classmethod
    def name(cls) -> str:
        return "archive_members"

    def schema(self):
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema) -> MemberReader:
        return MemberReader(json.loads(self.options["paths"]), self.options["members"])


def member_blocks(spark: SparkSession, paths: str | list[str], members: str) -> DataFrame:
    """Blocks of lines of the wanted members of the archives at ``paths``, as :func:`archives.text_blocks` gives them."""
    spark.dataSource.register(ArchiveMembers)
    given = json.dumps([paths] if isinstance(paths, str) else list(paths))
    blocks = spark.read.format("archive_members").option("paths", given).option("members", members).load()
    return blocks.select(F.xxhash64("archive").alias("archive_id"), "*")


def read_statement_members(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Statement lines and members of annual-statement archives, in the landed-table layout."""
    return archives.landed_statements(materialise(member_blocks(spark, paths, archives.STATEMENT_MEMBERS), "member_blocks"))


def read_capital_members(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Share-capital rows of share-capital archives, in the landed-table layout."""
    return archives.landed_capital(member_blocks(spark, paths, archives.CAPITAL_MEMBERS))
