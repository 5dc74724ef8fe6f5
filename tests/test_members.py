"""Archives read member by member equal archives read whole; each member is a task of its own."""

from __future__ import annotations

import zipfile

import pytest

from ledgerlens.sources import archives, members

_HEADER = "CNPJ_CIA;DT_REFER;VERSAO;ORDEM_EXERC;CD_CONTA;DS_CONTA;VL_CONTA"


@pytest.fixture
def landed(tmp_path):
    """Made-up archives: two years, one restated later, one damaged member, an index, an error page instead of a ZIP."""
    for year in (2019, 2020):
        with zipfile.ZipFile(tmp_path / f"dfp_cia_aberta_{year}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            for doc in ("DRE_con", "BPA_con", "BPA_ind"):
                lines = [f"00.000.000/0001-{i % 90:02};{year}-12-31;1;ÚLTIMO;3.{i};Conta {i};{i}.50" for i in range(500)]
                archive.writestr(f"dir/dfp_cia_aberta_{doc}_{year}.csv", "\r\n".join([_HEADER, *lines]).encode("latin-1"))
            archive.writestr(f"dfp_cia_aberta_BPP_con_{year}.csv", _HEADER)
            archive.writestr(f"dfp_cia_aberta_{year}.csv", "index")
    with zipfile.ZipFile(tmp_path / "fre_cia_aberta_2020.zip", "w") as archive:
        archive.writestr("fre_cia_aberta_capital_social_2020.csv", 'CNPJ_Companhia;Versao;Quantidade_Total_Acoes\n"A;B";1;10\n')
        archive.writestr("fre_cia_aberta_capital_social_2021.csv", "CNPJ_Companhia;Versao;Quantidade_Total_Acoes\ndamaged;1;10\n")
    damaged = (tmp_path / "fre_cia_aberta_2020.zip").read_bytes().replace(b"damaged;1;10", b"damaged;1;99")
    (tmp_path / "fre_cia_aberta_2020.zip").write_bytes(damaged)
    (tmp_path / "dfp_cia_aberta_2021.zip").write_text("<html>not found</html>")
    return str(tmp_path)


def _rows(df, *without):
    return sorted(map(str, df.drop("file_id", "line_id", "doc_id", "archive", "source_file", "landed_at", *without).collect()))


def test_members_equal_whole_archives(spark, landed):
    lines, files = members.read_statement_members(spark, landed)
    whole_lines, whole_files = archives.read_statement_archives(spark, landed)
    assert lines.count() == 3000 and files.count() == 8
    assert _rows(lines) == _rows(whole_lines) and _rows(files) == _rows(whole_files)
    assert lines.join(files, "file_id").count() == 3000
    assert _rows(members.read_capital_members(spark, landed)) == _rows(archives.read_capital_archives(spark, landed))


def test_each_member_is_a_partition_and_problems_are_told(spark, landed):
    blocks = members.member_blocks(spark, f"file://{landed}", archives.STATEMENT_MEMBERS)
    assert blocks.rdd.getNumPartitions() == 9  # four members of each of two archives, one unreadable archive
    told = archives.unreadable(blocks).collect()
    assert [(r.archive.rsplit("/", 1)[-1], r.member) for r in told] == [("dfp_cia_aberta_2021.zip", None)]
    capital = members.member_blocks(spark, [f"{landed}/fre_cia_aberta_2020.zip"], archives.CAPITAL_MEMBERS)
    assert [r.member for r in archives.unreadable(capital).collect()] == ["fre_cia_aberta_capital_social_2021.csv"]


def test_no_wanted_member_and_no_such_path(spark, landed):
    assert members.member_blocks(spark, f"{landed}/dfp_cia_aberta_2020.zip", "nothing").collect() == []
    with pytest.raises(Exception, match="nowhere"):
        members.member_blocks(spark, f"{landed}/nowhere", "x").collect()
