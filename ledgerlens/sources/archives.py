"""Readers for landed ZIP archives and extracted CSV files of regulatory data.

Spark's CSV reader cannot open ZIP files and binds columns by position, which
silently swaps values between members whose layouts differ. Python therefore
only unzips: it streams every member and hands on blocks of whole lines.
Splitting, binding fields by the member's own header and typing are column
expressions, so a few huge archives still spread over all tasks as blocks.

Archives are given as rows of ``archive_id, path, landed_at, content``.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlens.functions import rules
from ledgerlens.sources.storage import materialise

# Fields read from annual-statement members, by header name.
STATEMENT_FIELDS = (
    "CNPJ_CIA",
    "DT_REFER",
    "VERSAO",
    "DENOM_CIA",
    "ESCALA_MOEDA",
    "ORDEM_EXERC",
    "CD_CONTA",
    "DS_CONTA",
    "VL_CONTA",
)
# Fields read from share-capital members, by header name.
CAPITAL_FIELDS = (
    "CNPJ_Companhia",
    "Data_Referencia",
    "Versao",
    "Tipo_Capital",
    "Quantidade_Acoes_Ordinarias",
    "Quantidade_Acoes_Preferenciais",
    "Quantidade_Total_Acoes",
)
STATEMENT_MEMBERS = rf"dfp_cia_aberta_({'|'.join(rules.REQUESTED_DOCS)})_(con|ind)_[0-9]{{4}}\.csv"
CAPITAL_MEMBERS = r"fre_cia_aberta_capital_social_[0-9]{4}\.csv"
_BLOCK_BYTES = 4 << 20
BLOCKS = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("archive", pa.string()),
        ("member", pa.string()),
        ("landed_at", pa.timestamp("us", "UTC")),
        ("header", pa.string()),
        ("first_line", pa.int64()),
        ("n_lines", pa.int64()),
        ("block", pa.string()),
        ("problem", pa.string()),
    ]
)
_NAMES = pa.schema([("archive_id", pa.int64()), ("members", pa.list_(pa.string())), ("problem", pa.string())])
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def _line_blocks(stream) -> Iterator[tuple[int, bytes]]:
    """Whole lines in blocks of a few megabytes, each with the number of its first line."""
    number, rest = 1, b""
    while chunk := stream.read(_BLOCK_BYTES):
        cut = chunk.rfind(b"\n") + 1
        if cut:
            block = rest + chunk[:cut]
            yield number, block
            number, rest = number + block.count(b"\n"), chunk[cut:]
        else:
            rest += chunk
    # The last line may lack its end; a member with only a header still gives one empty block.
    if rest or number == 1:
        yield number, rest


def _open_members(path: str, content: bytes | None, wanted: re.Pattern, zipped: bool):
    """(name, function that opens it) of each wanted member; raises for content that isn't a ZIP archive."""
    if not zipped:
        name = path.rsplit("/", 1)[-1]
        return [(name, partial(io.BytesIO, content))] if wanted.fullmatch(name) else []
    archive = zipfile.ZipFile(io.BytesIO(content or b""))
    named = [(info.filename.rsplit("/", 1)[-1], info) for info in archive.infolist()]
    return [(name, partial(archive.open, info)) for name, info in named if wanted.fullmatch(name)]


def _check(opened) -> None:
    """Read a member to its end, which verifies its checksum, so a damaged one gives no lines at all."""
    with opened() as stream:
        while stream.read(_BLOCK_BYTES):
            pass


def blocks_of_member(name: str, opened) -> Iterator[dict]:
    """Blocks of lines of one member, or one row that tells why it can't be read."""
    try:
        _check(opened)
    except DAMAGED as error:
        yield {"member": name, "problem": str(error)}
        return
    with opened() as stream:
        header = stream.readline().decode("latin-1").rstrip("\r\n")
        for number, block in _line_blocks(stream):
            lines = block.count(b"\n") + (block != b"" and not block.endswith(b"\n"))
            text = block.decode("latin-1")
            yield {"member": name, "header": header, "first_line": number, "n_lines": lines, "block": text}


def _blocks_in(path: str, content: bytes | None, wanted: re.Pattern, zipped: bool) -> Iterator[dict]:
    """Blocks of one archive's wanted members; what can't be read gives one row that tells the problem."""
    try:
        members = _open_members(path, content, wanted, zipped)
    except DAMAGED as error:
        yield {"member": None, "problem": str(error)}
        return
    for name, opened in members:
        yield from blocks_of_member(name, opened)


def _blocks_of(batches: Iterator[pa.RecordBatch], members: str, zipped: bool) -> Iterator[pa.RecordBatch]:
    wanted = re.compile(members)
    for batch in batches:
        for at in range(batch.num_rows):
            archive = batch.slice(at, 1).to_pylist()[0]
            same = {"archive_id": archive["archive_id"], "archive": archive["path"], "landed_at": archive["landed_at"]}
            rows, size = [], 0
            for row in _blocks_in(archive["path"], archive["content"], wanted, zipped):
                rows.append(same | row)
                size += len(row.get("block", ""))
                if size >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, BLOCKS)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, BLOCKS)


def text_blocks(archives: DataFrame, members: str, zipped: bool = True) -> DataFrame:
    """Blocks of lines of the members whose name matches ``members``, written once.

    Content that isn't a readable archive gives one row with its ``problem``
    and no lines; so does each damaged member, beside the lines of the others.
    """
    given = archives.select("archive_id", "path", F.col("landed_at").cast("timestamp").alias("landed_at"), "content")
    blocks = given.mapInArrow(partial(_blocks_of, members=members, zipped=zipped), from_arrow_schema(BLOCKS))
    return materialise(blocks.repartition("archive_id", "member", "first_line"), "archive_blocks")


def unreadable(blocks: DataFrame) -> DataFrame:
    """Archives, or their members, that could not be read, and why."""
    return blocks.filter(F.col("problem").isNotNull()).select("archive_id", "archive", "member", "problem")


def _split(line: Column, quoted: bool) -> Column:
    """Fields of a line; with ``quoted`` a field in double quotes may hold separators and doubled quotes."""
    if not quoted:
        return F.split(line, ";")
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(r';("[^"]*(?:""[^"]*)*"(?=;|$)|[^;]*)'), 1)
    def bare(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.rlike('^".*"$'), inner).otherwise(field)

    return F.transform(fields, bare)


def member_lines(
    blocks: DataFrame, fields: tuple[str, ...], quoted: bool = False, missing: tuple[str, ...] = ("",), keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per data line with the requested ``fields`` bound by header name.

    Only a line feed ends a line; a carriage return before it is dropped.
    ``LINE`` counts a member's data lines from 1, blank ones included, though
    these give no row. Absent fields and the texts in ``missing`` are null.
    """
    ids = ("archive_id", "archive", "member", *keep)
    names = F.transform(_split(F.col("header"), quoted), lambda name: F.trim(name))
    lines = blocks.filter(F.col("problem").isNull()).select(
        *ids, names.alias("_names"), "first_line", F.posexplode(F.split("block", "\r?\n")).alias("_at", "_line")
    )
    split = lines.filter(F.col("_line") != "").select(
        *ids, (F.col("first_line") + F.col("_at")).alias("LINE"), "_names", _split(F.col("_line"), quoted).alias("_values")
    )
    values = [F.get("_values", (F.array_position("_names", F.lit(f)) - 1).cast("int")) for f in fields]
    return split.select(*ids, "LINE", *[F.when(~v.isin(*missing), v).alias(f) for f, v in zip(fields, values)])


def statement_lines(blocks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of annual-statement members: never quoted, with 'NA' for missing."""
    return member_lines(blocks, STATEMENT_FIELDS, missing=("", "NA"), keep=keep)


def capital_lines(blocks: DataFrame) -> DataFrame:
    """Lines of share-capital members that have a column of totals."""
    total = F.array_contains(_split(F.col("header"), True), "Quantidade_Total_Acoes")
    return member_lines(blocks.filter(total), CAPITAL_FIELDS, quoted=True)


def landed_statements(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statement lines and members in the landed-table layout.

    File and line ids are 64-bit hashes of the archive, member and line
    number, so a re-read gives the same ids. Members with only a header are
    members too.
    """
    file_id = F.xxhash64("archive", "member").alias("file_id")
    files = blocks.filter(F.col("problem").isNull()).groupBy(file_id, "archive", "member").agg(
        F.split(F.first("header"), ";").alias("header"), F.max("landed_at").alias("landed_at"), F.sum("n_lines").alias("line_count")
    )
    lines = statement_lines(blocks).select(
        F.xxhash64("archive", "member", "LINE").alias("line_id"), file_id, *STATEMENT_FIELDS
    )
    return lines, files


def landed_capital(blocks: DataFrame) -> DataFrame:
    """Share-capital rows in the landed-table layout."""
    return capital_lines(blocks).select(
        F.xxhash64("archive", "member", "LINE").alias("doc_id"),
        F.concat_ws("/", "archive", "member").alias("source_file"),
        *CAPITAL_FIELDS,
    )


def files_in(spark: SparkSession, paths, pattern: str = "*.zip") -> DataFrame:
    """Files of a landing folder as archive rows; the id is a hash of the path."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
    return found.select(
        F.xxhash64("path").alias("archive_id"), "path", F.col("modificationTime").alias("landed_at"), "content"
    )


def read_statement_archives(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Statement lines and members from landed annual-statement ZIP archives."""
    return landed_statements(text_blocks(files_in(spark, paths), STATEMENT_MEMBERS))


def read_statement_csv(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Statement lines and members from extracted member CSV files."""
    return landed_statements(text_blocks(files_in(spark, paths, "*.csv"), STATEMENT_MEMBERS, zipped=False))


def read_capital_archives(spark: SparkSession, paths) -> DataFrame:
    """Share-capital rows in the landed-table layout from share-capital ZIP archives."""
    return landed_capital(text_blocks(files_in(spark, paths), CAPITAL_MEMBERS))


def _names_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for archive_id, content in zip(batch["archive_id"], batch["content"]):
            row = {"archive_id": archive_id.as_py(), "members": [], "problem": None}
            try:
                names = zipfile.ZipFile(pa.BufferReader(content.as_buffer() or b"")).namelist()
                row["members"] = [name.rsplit("/", 1)[-1] for name in names]
            except DAMAGED as error:
                row["problem"] = str(error)
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, _NAMES)


def member_names(archives: DataFrame) -> DataFrame:
    """The member names of each archive, from its directory alone; unreadable ones have a ``problem``."""
    return archives.select("archive_id", "content").mapInArrow(_names_in, from_arrow_schema(_NAMES))
