"""Archive, CSV and wide-quote readers on small files the tests write."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import filings, shares
from ledgerlens.plans import archives as jobs
from ledgerlens.sources import archives, files
from ledgerlens.sources.storage import materialise


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-src-")


def _write_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("latin-1"))


def test_statement_archive_binds_by_header(spark):
    folder = _scratch()
    # Made-up filings; the second member has its columns in another order and no VERSAO.
    con = (
        "CNPJ_CIA;DT_REFER;VERSAO;DENOM_CIA;ESCALA_MOEDA;ORDEM_EXERC;CD_CONTA;DS_CONTA;VL_CONTA\n"
        "11.111.111/0001-11;2020-12-31;2;CIA A;MIL;ÚLTIMO;3.01  ;Receita;150.50\n"
        "11.111.111/0001-11;2020-12-31;2;CIA A;MIL;PENÚLTIMO;3.01;Receita;99\n"
        "11.111.111/0001-11;2020-12-31;2;CIA A;MIL;ÚLTIMO;3.02;Custo\x85 \"x;NA\n"
    )
    ind = (
        "VL_CONTA;CD_CONTA;ORDEM_EXERC;CNPJ_CIA;DS_CONTA\n"
        "7;3.01;ÚLTIMO;  11.111.111/0001-11;Receita\n"
        "\n"
    )
    _write_zip(
        os.path.join(folder, "dfp_cia_aberta_2020.zip"),
        {"dfp_cia_aberta_DRE_con_2020.csv": con, "dfp_cia_aberta_DRE_ind_2020.csv": ind, "readme.txt": "x"},
    )
    lines, members = archives.read_statement_archives(spark, folder)
    assert members.count() == 2
    report = {r["member"]: r["MISSING"] for r in filings.header_check(members).collect()}
    assert report == {}
    typed = {(r["SCOPE"], r["CD_CONTA"]): r for r in filings.typed_lines(lines, members).collect()}
    assert typed[("con", "3.01")]["VL_CONTA"] == 150500.0
    assert typed[("con", "3.02")]["VL_CONTA"] is None
    assert typed[("ind", "3.01")]["VL_CONTA"] == 7.0 and typed[("ind", "3.01")]["VERSION"] is None
    facts = {r["CD_CONTA"]: r["VL_CONTA"] for r in filings.account_facts(lines, members).collect()}
    assert facts == {"3.01": 150500.0, "3.02": None}
    again, _ = archives.read_statement_archives(spark, folder)
    assert sorted(r[0] for r in lines.select("line_id").collect()) == sorted(r[0] for r in again.select("line_id").collect())


def test_capital_archive_with_quotes(spark):
    folder = _scratch()
    text = (
        'CNPJ_Companhia;Data_Referencia;Versao;Tipo_Capital;Quantidade_Acoes_Ordinarias;'
        'Quantidade_Acoes_Preferenciais;Quantidade_Total_Acoes\n'
        '22.222.222/0001-22;2021-12-31;1;"Capital Integralizado";100;50;150\n'
        '22.222.222/0001-22;2021-12-31;2;"Capital Emitido";"";;300\n'
    )
    _write_zip(os.path.join(folder, "fre_2021.zip"), {"fre_cia_aberta_capital_social_2021.csv": text})
    capital = archives.read_capital_archives(spark, folder)
    got = shares.share_counts(capital).collect()
    assert [(r["ANO"], r["QTDE_ACOES"], r["QTDE_ON"]) for r in got] == [(2021, 300.0, None)]


def test_extracted_statement_csv(spark):
    folder = _scratch()
    with open(os.path.join(folder, "dfp_cia_aberta_BPA_con_2019.csv"), "wb") as f:
        f.write("CNPJ_CIA;ORDEM_EXERC;CD_CONTA;VL_CONTA;DS_CONTA\nX;ÚLTIMO;1;10;Ativo\n".encode("latin-1"))
    lines, members = archives.read_statement_csv(spark, folder)
    assert [(r["ANO"], r["VL_CONTA"]) for r in filings.account_facts(lines, members).collect()] == [(2019, 10.0)]


def test_registry_and_ticker_csv(spark):
    folder = _scratch()
    reg = os.path.join(folder, "cad.csv")
    with open(reg, "wb") as f:
        f.write("CNPJ_CIA;DENOM_SOCIAL;SIT;SETOR_ATIV\n1;CIA;ATIVO;Bancos Múltiplos\n".encode("latin-1"))
    row = files.read_registry_csv(spark, reg).first()
    assert (row["CNPJ_CIA"], row["SETOR_ATIV"], row["DT_REG"]) == ("1", "Bancos Múltiplos", None)
    tick = os.path.join(folder, "map.csv")
    with open(tick, "w", encoding="utf-8") as f:
        f.write("CNPJ_CIA;TICKER;RAZAO_CVM\n1;ABCD3;Cia\n\n\n")
    assert files.read_ticker_map_csv(spark, tick).count() == 1


def test_wide_quotes_to_rows(spark):
    nan = float("nan")
    group = "struct<Open: double, High: double, Low: double, Close: double, Adj_Close: double, Volume: double>"
    # Made-up quotes: a NaN field, a day without trading, a ticker not yet listed; a note that isn't a quote.
    day = ("2024-01-02", dt.datetime(2024, 1, 3), (1.0, 2.0, 0.5, nan, None, 100.0), None, "x")
    idle = ("2024-01-03", dt.datetime(2024, 1, 3), (nan,) * 6, (1.0,) * 6, None)
    wide = spark.createDataFrame([day, day, idle], f"DATA string, fetched_at timestamp_ntz, AB3 {group}, `C.D4` {group}, note string")
    rows = sorted(tuple(r) for r in files.wide_quotes_to_rows(wide).collect())
    first = ("AB3.SA", "2024-01-02", 1.0, 2.0, 0.5, None, None, 100.0, day[1])
    assert rows == [first, first, ("C.D4.SA", "2024-01-03", *[1.0] * 6, day[1])]


def _zip(members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def _landed(spark, contents: dict[int, bytes]):
    rows = [(i, f"landing/{i}.zip", dt.datetime(2021, 1, 1), content) for i, content in contents.items()]
    return spark.createDataFrame(rows, "archive_id bigint, path string, landed_at timestamp_ntz, content binary")


def test_lines_blocks_and_damage(spark):
    # Made-up members: blank line, no final line end, only a header, and one damaged on purpose.
    good = _zip(
        {
            "dfp_cia_aberta_DRE_con_2020.csv": b"CD_CONTA;DS_CONTA\r\n1;a\x85b\r\n\r\n2;NA\n3;\"x",
            "dfp_cia_aberta_BPA_con_2020.csv": b"CD_CONTA;VL_CONTA\n",
            "dfp_cia_aberta_DVA_con_2020.csv": b"CD_CONTA\n9\n",
        }
    )
    damaged = _zip({"dfp_cia_aberta_DRE_con_2019.csv": b"CD_CONTA\n12345\n"}).replace(b"12345", b"12346", 1)
    blocks = archives.text_blocks(_landed(spark, {1: good, 2: damaged, 3: b"<html>", 4: None}), archives.STATEMENT_MEMBERS)
    lines = archives.statement_lines(blocks).select("archive_id", "LINE", "CD_CONTA", "DS_CONTA", "VL_CONTA").collect()
    assert sorted(map(tuple, lines)) == [(1, 1, "1", "a\x85b", None), (1, 3, "2", None, None), (1, 4, "3", '"x', None)]
    assert sorted(r["archive_id"] for r in archives.unreadable(blocks).collect()) == [2, 3, 4]
    _, members = archives.landed_statements(blocks)
    assert {r["member"][15:18]: (r["header"], r["line_count"]) for r in members.collect()} == {
        "DRE": (["CD_CONTA", "DS_CONTA"], 4),
        "BPA": (["CD_CONTA", "VL_CONTA"], 0),
    }


def test_blocks_hold_whole_lines(monkeypatch):
    monkeypatch.setattr(archives, "_BLOCK_BYTES", 5)
    text = b"a\nlonger than a block\n\nb\nc"
    blocks = list(archives._line_blocks(io.BytesIO(text)))
    before = b""
    for number, block in blocks:
        assert number == before.count(b"\n") + 1 and before[-1:] in (b"", b"\n")
        before += block
    assert before == text and len(blocks) > 2


def test_quoted_capital_fields(spark):
    header = 'CNPJ_Companhia;Nome;Versao;Quantidade_Total_Acoes'
    text = f'{header}\nA;"X; ""Y""";1;10\nB;;2;\nC;"";3;7\n'
    blocks = archives.text_blocks(_landed(spark, {1: _zip({"fre_cia_aberta_capital_social_2011.csv": text})}), archives.CAPITAL_MEMBERS)
    named = archives.member_lines(blocks, ("CNPJ_Companhia", "Nome", "Quantidade_Total_Acoes"), quoted=True)
    got = sorted(tuple(r)[-3:] for r in named.collect())
    assert got == [("A", 'X; "Y"', "10"), ("B", None, None), ("C", None, "7")]


def test_load_resumes_and_takes_new_archives(spark, monkeypatch):
    head = "CNPJ_CIA;VERSAO;ORDEM_EXERC;CD_CONTA;VL_CONTA\n"

    def filed(year, version, value):
        # Made-up filing of one account.
        return _zip({f"dfp_cia_aberta_DRE_con_{year}.csv": f"{head}A;{version};ÚLTIMO;3.01;{value}\n".encode("latin-1")})

    out = _scratch()
    first = {1: filed(2019, 1, 5), 2: filed(2020, 1, 7), 3: b"no archive"}
    loaded, stop_at = [], 2020
    load_years = jobs._load_years

    def watched(landed, wanted, kind, where):
        years = [r["ANO"] for r in wanted.collect()]
        if stop_at in years:
            raise KeyboardInterrupt
        loaded.extend(years)
        load_years(landed, wanted, kind, where)

    monkeypatch.setattr(jobs, "_load_years", watched)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_archives(_landed(spark, first), out, years_per_step=1)
    stop_at = None
    record = jobs.load_archives(_landed(spark, first), out, years_per_step=1)
    assert sorted(map(tuple, record.collect())) == [("dfp", 2019, 1, 1, 5.0), ("dfp", 2020, 1, 1, 7.0)]
    record = jobs.load_archives(_landed(spark, first | {4: filed(2019, 2, 6)}), out)
    assert sorted(map(tuple, record.collect())) == [("dfp", 2019, 1, 1, 6.0), ("dfp", 2020, 1, 1, 7.0)]
    assert loaded == [2019, 2020, 2019]
    assert [r["archive_id"] for r in spark.read.parquet(f"{out}/unreadable").collect()] == [3]


def test_a_damaged_member_costs_only_itself_and_keeps_its_year_open(spark):
    def filed(code):
        # Made-up filing of one account.
        return f"CNPJ_CIA;VERSAO;ORDEM_EXERC;CD_CONTA;VL_CONTA\nA;1;ÚLTIMO;{code};5\n".encode("latin-1")

    names = [f"dfp_cia_aberta_{part}.csv" for part in ("DRE_con_2019", "BPA_con_2019", "DRE_con_2020")]
    whole = _zip(dict(zip(names, map(filed, ("3.01", "1.01", "3.02")))))
    damaged = whole.replace(b";3.01;", b";3.09;", 1)  # corrupted on purpose: the first member's checksum fails
    blocks = archives.text_blocks(_landed(spark, {1: damaged}), archives.STATEMENT_MEMBERS)
    assert sorted(r["CD_CONTA"] for r in archives.statement_lines(blocks).collect()) == ["1.01", "3.02"]
    assert [r["member"] for r in archives.unreadable(blocks).collect()] == [names[0]]

    out = _scratch()
    record = jobs.load_archives(_landed(spark, {1: damaged}), out)
    assert [tuple(r) for r in record.collect()] == [("dfp", 2020, 1, 1, 5.0)]
    record = jobs.load_archives(_landed(spark, {1: whole}), out)
    assert sorted(map(tuple, record.collect())) == [("dfp", 2019, 2, 1, 10.0), ("dfp", 2020, 1, 1, 5.0)]


def test_very_large_rows_are_stored_in_small_row_groups(spark):
    rows = spark.range(64).select("id", F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.hash(i, "id")).alias("values")).coalesce(1)
    stored = materialise(rows, "large_rows", row_group_bytes=100_000)
    (path,) = stored.inputFiles()
    held = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(held.row_group(i).num_rows for i in range(held.num_row_groups)) <= 10
    assert stored.count() == 64
