"""Typing, deduplication and share counts on small hand-built filings."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import filings, shares
from ledgerlens.sources import schemas

LINE = schemas.STATEMENT_LINES
FILE = schemas.STATEMENT_FILES
T0 = dt.datetime(2021, 3, 1)
HEADER = ["CNPJ_CIA", "DT_REFER", "VERSAO", "ESCALA_MOEDA", "ORDEM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA"]


def _files(spark, members):
    rows = [(i, "a.zip", m, HEADER, T0, 1) for i, m in members]
    return spark.createDataFrame(rows, FILE)


def _line(line_id, file_id, code, value, version="1", scale="MIL", period="ÚLTIMO", cnpj="11.111.111/0001-11", desc="X"):
    return (line_id, file_id, cnpj, "2020-12-31", version, "CIA", scale, period, code, desc, value)


def test_values_are_scaled_and_parsed(spark):
    files = _files(spark, [(1, "dfp_cia_aberta_DRE_con_2020.csv")])
    lines = spark.createDataFrame(
        [
            _line(1, 1, "3.01", "150.50", scale="MIL"),
            _line(2, 1, "3.02", "100", scale="mil"),
            _line(3, 1, "3.03", "100", scale="UNIDADE"),
            _line(4, 1, "3.04", "NA"),
            _line(5, 1, "3.05", "1.234,56"),
            _line(6, 1, "3.06", "-35", scale=None),
            _line(7, 1, "3.07", "5", period="PENÚLTIMO"),
            _line(8, 1, " 3.08  ", " 12 ", cnpj="  11.111.111/0001-11"),
        ],
        LINE,
    )
    got = {r["CD_CONTA"]: r for r in filings.typed_lines(lines, files).collect()}
    assert got["3.01"]["VL_CONTA"] == 150500.0
    assert got["3.02"]["VL_CONTA"] == 100000.0
    assert got["3.03"]["VL_CONTA"] == 100.0
    assert got["3.04"]["VL_CONTA"] is None
    assert got["3.05"]["VL_CONTA"] is None
    assert got["3.06"]["VL_CONTA"] == -35.0
    assert "3.07" not in got
    assert got["3.08"]["VL_CONTA"] == 12000.0
    assert got["3.08"]["CNPJ_CIA"] == "11.111.111/0001-11"
    assert got["3.01"]["ANO"] == 2020 and got["3.01"]["SCOPE"] == "con"


def test_provenance_ranks(spark):
    files = _files(
        spark,
        [
            (1, "dfp_cia_aberta_DFC_MI_con_2019.csv"),
            (2, "dfp_cia_aberta_DFC_MD_ind_2019.csv"),
            (3, "dfp_cia_aberta_DVA_con_2019.csv"),
            (4, "dfp_cia_aberta_BPA_ind_2021.csv"),
        ],
    )
    got = {r["file_id"]: r for r in filings.file_provenance(files).collect()}
    assert (got[1]["DOC_TYPE"], got[1]["SCOPE_RANK"], got[1]["METHOD_RANK"], got[1]["REQUESTED"]) == ("DFC", 1, 1, True)
    assert (got[2]["DOC_TYPE"], got[2]["SCOPE_RANK"], got[2]["METHOD_RANK"]) == ("DFC", 2, 2)
    assert (got[3]["DOC_TYPE"], got[3]["REQUESTED"]) == ("DVA", False)
    assert (got[4]["ANO"], got[4]["METHOD_RANK"]) == (2021, 0)


def test_header_check_lists_missing_in_order(spark):
    rows = [
        (1, "a", "dfp_cia_aberta_DRE_con_2010.csv", ["CNPJ_CIA", "CD_CONTA", "VL_CONTA", "ORDEM_EXERC"], T0, 1),
        (2, "a", "dfp_cia_aberta_DRE_ind_2010.csv", ["VL_CONTA", "CNPJ_CIA", "CD_CONTA", "DS_CONTA", "ORDEM_EXERC"], T0, 1),
        (3, "a", "dfp_cia_aberta_DVA_ind_2010.csv", ["cd_conta", "CNPJ_CIA"], T0, 1),
    ]
    got = {r["file_id"]: r["MISSING"] for r in filings.header_check(spark.createDataFrame(rows, FILE)).collect()}
    assert got == {1: ["DS_CONTA"], 3: ["CD_CONTA", "VL_CONTA", "ORDEM_EXERC", "DS_CONTA"]}


def test_dedup_prefers_consolidated_indirect_and_numeric_version(spark):
    files = _files(
        spark,
        [
            (1, "dfp_cia_aberta_BPA_con_2020.csv"),
            (2, "dfp_cia_aberta_BPA_ind_2020.csv"),
            (3, "dfp_cia_aberta_DFC_MI_con_2020.csv"),
            (4, "dfp_cia_aberta_DFC_MD_con_2020.csv"),
        ],
    )
    lines = spark.createDataFrame(
        [
            _line(1, 1, "1", "1", version="1"),
            _line(2, 2, "1", "2", version="5"),
            _line(3, 3, "6.01", "3"),
            _line(4, 4, "6.01", "4"),
            _line(5, 1, "1.01", "5", version="9"),
            _line(6, 1, "1.01", "6", version="10"),
            _line(7, 2, "1.02", "7", version="1"),
            _line(8, 1, "1.03", "8", version=None),
            _line(9, 1, "1.03", "9", version="2"),
        ],
        LINE,
    )
    won = {r["CD_CONTA"]: r for r in filings.filing_dedup(filings.typed_lines(lines, files)).collect()}
    assert won["1"]["line_id"] == 1
    assert won["6.01"]["line_id"] == 3
    assert won["1.01"]["line_id"] == 6 and won["1.01"]["VERSION"] == 10
    assert won["1.02"]["SCOPE"] == "ind"
    assert won["1.03"]["line_id"] == 9
    mix = filings.scope_mix(filings.filing_winners(filings.typed_lines(lines, files))).collect()
    assert [(r["N_CON"], r["N_IND"]) for r in mix] == [(4, 1)]


def test_dedup_ties_break_on_value_then_description(spark):
    files = _files(spark, [(1, "dfp_cia_aberta_DRE_con_2020.csv")])
    lines = spark.createDataFrame(
        [
            _line(1, 1, "3.01", "10", desc="b"),
            _line(2, 1, "3.01", "20", desc="c"),
            _line(3, 1, "3.01", "20", desc="a"),
            _line(4, 1, "3.01", None, desc="a"),
        ],
        LINE,
    )
    won = filings.filing_dedup(filings.typed_lines(lines, files)).collect()
    assert [r["line_id"] for r in won] == [3]


CAPITAL = schemas.CAPITAL_FILINGS


def _cap(doc, version, kind, total, on="1", pn="2", cnpj="22.222.222/0001-22", year=2020):
    return (doc, f"x/fre_cia_aberta_capital_social_{year}.csv", cnpj, f"{year}-12-31", version, kind, on, pn, total)


def test_share_counts_latest_paid_in(spark):
    rows = [
        _cap(1, "1", "Capital Integralizado", "500000"),
        _cap(2, "2", "Capital Integralizado", "800000", on="NA", pn=""),
        _cap(3, "2", "Capital Emitido", "900000"),
        _cap(4, "3", "Capital Autorizado", "9000000"),
        _cap(5, "1", "Capital Autorizado", "100", cnpj="33.333.333/0001-33"),
        _cap(6, "1", None, "700", cnpj="44.444.444/0001-44 "),
    ]
    got = {r["CNPJ_CIA"]: r for r in shares.share_counts(spark.createDataFrame(rows, CAPITAL)).collect()}
    assert set(got) == {"22.222.222/0001-22", "44.444.444/0001-44"}
    first = got["22.222.222/0001-22"]
    assert (first["QTDE_ACOES"], first["QTDE_ON"], first["QTDE_PN"], first["ANO"]) == (800000.0, None, None, 2020)
    assert got["44.444.444/0001-44"]["QTDE_ACOES"] == 700.0


def test_share_counts_fail_on_bad_numbers(spark):
    rows = [_cap(1, "v2", "Capital Integralizado", "5")]
    with pytest.raises(Exception):
        shares.share_counts(spark.createDataFrame(rows, CAPITAL)).collect()
    rows = [_cap(1, "1", "Capital Integralizado", "12,5")]
    with pytest.raises(Exception):
        shares.share_counts(spark.createDataFrame(rows, CAPITAL)).collect()


def test_share_dilution(spark):
    counts = spark.createDataFrame(
        [("A", 2018, 100.0), ("A", 2020, 150.0), ("A", 2021, None), ("A", 2022, 10.0)],
        "CNPJ_CIA string, ANO int, QTDE_ACOES double",
    )
    got = {r["ANO"]: r for r in shares.share_dilution(counts).collect()}
    assert set(got) == {2020, 2021, 2022}
    assert got[2020]["VARIACAO"] == pytest.approx(0.5)
    assert got[2021]["VARIACAO"] is None
    assert got[2022]["QTDE_ANTERIOR"] is None and got[2022]["VARIACAO"] is None
