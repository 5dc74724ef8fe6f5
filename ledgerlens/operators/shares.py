"""Share counts from share-capital filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import sdiv
from ledgerlens.functions.text import parse_decimal, parse_integer, strip

_SOURCE_YEAR = r"capital_social_([0-9]{4})\.csv$"


def typed_capital(capital: DataFrame, ids: tuple[str, ...], member: str = "source_file") -> DataFrame:
    """Share-capital rows of every type with typed version and counts.

    The version and a non-empty total must be numbers: the job fails otherwise.
    Common and preferred counts are read leniently. The fiscal year comes from
    the file name in ``member``; rows of other files are left out.
    """
    version = parse_integer("Versao")
    total = parse_decimal("Quantidade_Total_Acoes")
    empty = F.coalesce(strip("Quantidade_Total_Acoes"), F.lit("")) == ""
    valid = version.isNotNull() & (empty | total.isNotNull())
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{i}="), F.col(i).cast("string")) for i in ids])
    checked = F.when(valid, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("share filing with a non-numeric version or total: "), where))
    )
    year = F.regexp_extract(member, _SOURCE_YEAR, 1)
    return (
        capital.select(
            *ids,
            checked.alias("_valid"),
            strip("CNPJ_Companhia").alias("CNPJ_CIA"),
            F.when(year != "", year.cast("int")).alias("ANO"),
            version.alias("VERSAO"),
            F.col("Tipo_Capital").alias("TIPO_CAPITAL"),
            total.alias("QTDE_ACOES"),
            parse_decimal("Quantidade_Acoes_Ordinarias").alias("QTDE_ON"),
            parse_decimal("Quantidade_Acoes_Preferenciais").alias("QTDE_PN"),
        )
        .filter(F.col("_valid") & F.col("ANO").isNotNull())
        .drop("_valid")
    )


def share_counts(capital: DataFrame) -> DataFrame:
    """Shares outstanding per company and fiscal year.

    Eligible rows are paid-in or issued capital, or rows of old layouts with no
    capital type. The winner per company-year has the highest version, then
    paid-in capital, then the larger total, then the smaller document id.
    """
    kind = F.col("TIPO_CAPITAL")
    rows = typed_capital(capital, ("doc_id",)).filter(
        kind.isNull() | kind.isin(rules.PAID_IN_CAPITAL, rules.ISSUED_CAPITAL)
    )
    w = Window.partitionBy("CNPJ_CIA", "ANO").orderBy(
        F.col("VERSAO").desc(),
        F.coalesce(kind == rules.PAID_IN_CAPITAL, F.lit(False)).desc(),
        F.col("QTDE_ACOES").desc_nulls_last(),
        F.col("doc_id").asc(),
    )
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("CNPJ_CIA", "ANO", "QTDE_ACOES", "QTDE_ON", "QTDE_PN")
    )


def share_dilution(shares: DataFrame) -> DataFrame:
    """Change in total shares against the company's previous filed year."""
    w = Window.partitionBy("CNPJ_CIA").orderBy("ANO")
    prev = F.lag("QTDE_ACOES").over(w)
    has_prev = F.lag(F.lit(1)).over(w)
    return (
        shares.select("CNPJ_CIA", "ANO", "QTDE_ACOES", prev.alias("QTDE_ANTERIOR"), has_prev.alias("_has_prev"))
        .filter(F.col("_has_prev").isNotNull())
        .select(
            "CNPJ_CIA",
            "ANO",
            "QTDE_ACOES",
            "QTDE_ANTERIOR",
            F.when(
                (F.col("QTDE_ANTERIOR") > 0) & F.col("QTDE_ACOES").isNotNull(),
                sdiv(F.col("QTDE_ACOES"), F.col("QTDE_ANTERIOR")) - 1,
            ).alias("VARIACAO"),
        )
    )
