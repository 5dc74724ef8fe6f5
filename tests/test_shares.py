"""Which share-capital filing wins for a company and year."""

from __future__ import annotations

from ledgerlens.operators import shares


def test_untyped_and_issued_rows_compete_by_their_totals(spark):
    row = lambda doc_id, kind, total: (doc_id, "x/fre_cia_aberta_capital_social_2021.csv", "1", "2021-12-31", "2", kind, None, None, total)
    names = ["doc_id", "source_file", "CNPJ_Companhia", "Data_Referencia", "Versao", "Tipo_Capital", "Quantidade_Acoes_Ordinarias", "Quantidade_Acoes_Preferenciais", "Quantidade_Total_Acoes"]
    schema = ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names)
    rows = [row(1, "Capital Emitido", "100"), row(2, None, "200")]
    assert shares.share_counts(spark.createDataFrame(rows, schema)).first()["QTDE_ACOES"] == 200
    rows.append(row(3, "Capital Integralizado", "50"))
    assert shares.share_counts(spark.createDataFrame(rows, schema)).first()["QTDE_ACOES"] == 50
