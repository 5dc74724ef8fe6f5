"""Sectors, tickers, account labels and the account pivot.

Facts carry a company, a fiscal year, an account code, a description and a
value. A company's category (industrial, bank, insurer) decides which chart of
accounts names its codes; description rules name depreciation, capital
expenditure, dividends paid and insurer EBIT first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.arith import exact_sum
from ledgerlens.functions.text import contains_any, normalise, strip
from ledgerlens.functions.memo import per_application

c = F.col


def classify_sector(sector: Column, keywords=rules.SECTOR_KEYWORDS) -> Column:
    """Category of a normalised sector text; the first keyword group that hits wins."""
    out = None
    for category, words in keywords:
        hit = contains_any(sector, words)
        out = F.when(hit, F.lit(category)) if out is None else out.when(hit, F.lit(category))
    return out.otherwise(F.lit(rules.INDUSTRIAL))


def sector_registry(registry: DataFrame, keywords=rules.SECTOR_KEYWORDS) -> DataFrame:
    """One sector and one category per company.

    The sector is the smallest non-empty normalised sector text of the
    company's registry rows ('' when there is none); registration status plays
    no part.
    """
    sector = normalise("SETOR_ATIV")
    return (
        registry.select(strip("CNPJ_CIA").alias("CNPJ_CIA"), F.when(sector != "", sector).alias("_sector"))
        .groupBy("CNPJ_CIA")
        .agg(F.coalesce(F.min("_sector"), F.lit("")).alias("SETOR_ATIV"))
        .withColumn("CATEGORIA", classify_sector(F.col("SETOR_ATIV"), keywords))
    )


def ticker_map(tickers: DataFrame) -> DataFrame:
    """Distinct (company, ticker) pairs with a normalised company name.

    Blank tickers are dropped; when a pair carries several names the smallest
    normalised one is kept.
    """
    ticker = strip("TICKER")
    return (
        tickers.select(strip("CNPJ_CIA").alias("CNPJ_CIA"), ticker.alias("TICKER"), normalise("RAZAO_CVM").alias("_name"))
        .filter(F.col("TICKER").isNotNull() & (F.col("TICKER") != ""))
        .groupBy("CNPJ_CIA", "TICKER")
        .agg(F.min("_name").alias("RAZAO_CVM"))
    )


def with_category(facts: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add CATEGORIA and SETOR_ATIV to facts; unknown companies are industrial.

    The registry has one row per company; Spark's size threshold decides
    whether it is broadcast or shuffled.
    """
    return facts.join(sectors, "CNPJ_CIA", "left").select(
        *facts.columns,
        F.coalesce(F.col("CATEGORIA"), F.lit(rules.INDUSTRIAL)).alias("CATEGORIA"),
        F.coalesce(F.col("SETOR_ATIV"), F.lit(rules.UNKNOWN_SECTOR)).alias("SETOR_ATIV"),
    )


def text_rule_name(code: Column, description: Column, category: Column, text_rules=rules.TEXT_RULES) -> Column:
    """Account named by the first matching description rule, else null.

    ``description`` must already be normalised (see :func:`rule_description`).
    """
    out = None
    for name, cond in text_rule_conditions(code, description, category, text_rules):
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def text_rule_conditions(code: Column, desc: Column, category: Column, text_rules=rules.TEXT_RULES) -> list[tuple[str, Column]]:
    """Each description rule's account and whether its own conditions hold, whatever the other rules say.

    The code prefix and the category are tested before the description.
    """
    out = []
    for name, prefix, insurer_only, required, forbidden in text_rules:
        cond = F.lit(True)
        if prefix is not None:
            cond = code.startswith(prefix)
        if insurer_only:
            cond = cond & (category == F.lit(rules.SEGURADORA))
        text = None
        for group in required:
            hit = contains_any(desc, group)
            text = hit if text is None else (text & hit)
        for word in forbidden:
            text = text & ~desc.contains(word)
        out.append((name, F.when(cond, F.coalesce(text, F.lit(False))).otherwise(F.lit(False))))
    return out


def rule_description(code: Column, description: Column, category: Column, text_rules=rules.TEXT_RULES) -> Column:
    """The normalised description, computed only for lines some rule may name.

    Lines outside every rule's code prefix and category get null, so the
    normalisation runs once and only on candidate lines.
    """
    candidate = None
    for _name, prefix, insurer_only, _required, _forbidden in text_rules:
        cond = F.lit(True) if prefix is None else code.startswith(prefix)
        if insurer_only:
            cond = cond & (category == F.lit(rules.SEGURADORA))
        candidate = cond if candidate is None else (candidate | cond)
    return F.when(candidate, normalise(description))


def _with_rule_name(df: DataFrame, text_rules=rules.TEXT_RULES) -> DataFrame:
    code, cat = F.col("CD_CONTA"), F.col("CATEGORIA")
    return df.withColumn("_desc", rule_description(code, F.col("DS_CONTA"), cat, text_rules)).withColumn(
        "_text_conta", text_rule_name(code, F.col("_desc"), cat, text_rules)
    ).drop("_desc")


def account_text_rules(facts_with_category: DataFrame, text_rules=rules.TEXT_RULES) -> DataFrame:
    """Facts named by a description rule."""
    return (
        _with_rule_name(facts_with_category, text_rules)
        .select("CNPJ_CIA", "ANO", "CD_CONTA", F.col("_text_conta").alias("CONTA"))
        .filter(F.col("CONTA").isNotNull())
    )


def chart_lookup(chart: DataFrame) -> DataFrame:
    """The chart of accounts as a (category, code) -> account lookup.

    The chart is a fixed rule table of a few dozen rows, so it is broadcast.
    """
    return F.broadcast(
        chart.select("CATEGORIA", "CD_CONTA", F.col("CONTA").alias("_chart_conta")).dropDuplicates(
            ["CATEGORIA", "CD_CONTA"]
        )
    )


def label_candidates(facts_with_category: DataFrame, chart: DataFrame, text_rules=rules.TEXT_RULES) -> DataFrame:
    """Every fact with its label, null when neither a rule nor the chart names it."""
    return (
        _with_rule_name(facts_with_category, text_rules)
        .join(chart_lookup(chart), ["CATEGORIA", "CD_CONTA"], "left")
        .withColumn("CONTA", F.coalesce(F.col("_text_conta"), F.col("_chart_conta")))
        .drop("_text_conta", "_chart_conta")
    )


def account_labels(facts_with_category: DataFrame, chart: DataFrame, text_rules=rules.TEXT_RULES) -> DataFrame:
    """Labelled facts: description rule first, the category's chart second."""
    return label_candidates(facts_with_category, chart, text_rules).filter(F.col("CONTA").isNotNull())


def account_pivot(labels: DataFrame, accounts=rules.ACCOUNT_COLUMNS) -> DataFrame:
    """One row per company-year with one summed column per account.

    A missing account is 0.0, never null. All codes carrying a name are summed,
    whatever their hierarchy. One hash aggregation with map-side combining;
    sums are exact so they do not depend on row order.
    """
    return labels.groupBy("CNPJ_CIA", "ANO", "CATEGORIA", "SETOR_ATIV").agg(*_account_sums(tuple(accounts)))


@per_application
def _account_sums(accounts: tuple) -> list[Column]:
    return [
        F.coalesce(exact_sum(F.when(F.col("CONTA") == F.lit(name), F.col("VL_CONTA"))), F.lit(0.0)).alias(name)
        for name in accounts
    ]


def chart_by_code(chart: DataFrame, categories: tuple) -> DataFrame:
    """The chart as one row per code with the account it names in each category.

    A fixed rule table of a few dozen rows, so it is broadcast.
    """
    return F.broadcast(
        chart.dropDuplicates(["CATEGORIA", "CD_CONTA"])
        .groupBy("CD_CONTA")
        .pivot("CATEGORIA", list(categories))
        .agg(F.first("CONTA"))
    )


def company_account_sums(
    facts: DataFrame,
    sectors: DataFrame,
    chart: DataFrame,
    text_rules=rules.TEXT_RULES,
    accounts=rules.ACCOUNT_COLUMNS,
) -> DataFrame:
    """The account pivot without joining the registry to every fact.

    Each fact is labelled for all three categories at once (description rules,
    then that category's chart) and becomes one row per category that names
    it; the rows are summed per company, year and category with map-side
    combining, and only these sums meet the registry, which keeps each
    company's own category. A registry too large to broadcast therefore never
    forces a shuffle of the facts. Equals :func:`account_pivot` over
    :func:`account_labels`.
    """
    per_category = labels_by_category(facts, chart, text_rules)
    sums = per_category.groupBy("CNPJ_CIA", "ANO", "_CATEGORY").agg(*_account_sums(tuple(accounts)))
    return in_own_category(sums, sectors).select("CNPJ_CIA", "ANO", "CATEGORIA", "SETOR_ATIV", *accounts)


def labels_by_category(facts: DataFrame, chart: DataFrame, text_rules=rules.TEXT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact and category (``_CATEGORY``) whose rules or chart name it; ``keep`` names columns to carry along."""
    categories = tuple([name for name, _ in rules.SECTOR_KEYWORDS] + [rules.INDUSTRIAL])
    # The description is cleaned once, in a column of its own; every rule of every category reads that.
    labelled = facts.select("CNPJ_CIA", "ANO", "CD_CONTA", "VL_CONTA", *keep, normalise("DS_CONTA").alias("_desc")).join(
        chart_by_code(chart, tuple(categories)), "CD_CONTA", "left"
    )
    return labelled.select("CNPJ_CIA", "ANO", "VL_CONTA", *keep, _labels_per_category(categories, text_rules)).filter(
        F.col("CONTA").isNotNull()
    )


def in_own_category(sums: DataFrame, sectors: DataFrame) -> DataFrame:
    """Of sums per company and ``_CATEGORY``, those of the company's own category, with its sector."""
    return (
        sums.join(sectors, "CNPJ_CIA", "left")
        .withColumn("CATEGORIA", F.coalesce(F.col("CATEGORIA"), F.lit(rules.INDUSTRIAL)))
        .filter(F.col("_CATEGORY") == F.col("CATEGORIA"))
        .withColumn("SETOR_ATIV", F.coalesce(F.col("SETOR_ATIV"), F.lit(rules.UNKNOWN_SECTOR)))
        .drop("_CATEGORY")
    )


@per_application
def _labels_per_category(categories: tuple, text_rules) -> Column:
    """Inline of one (category, account) row per category that labels the fact."""
    code = F.col("CD_CONTA")
    entries = []
    for category in categories:
        cat = F.lit(category)
        label = F.coalesce(text_rule_name(code, F.col("_desc"), cat, text_rules), F.col(category))
        entries.append(F.struct(cat.alias("_CATEGORY"), label.alias("CONTA")))
    return F.inline(F.array(*entries))


def insurer_cash() -> Column:
    """Insurers' cash plus short- and long-term investments; others unchanged."""
    return F.when(
        F.col("CATEGORIA") == F.lit(rules.SEGURADORA),
        F.col("CAIXA_EQUIVALENTES") + F.col("APLICACOES_CP") + F.col("APLICACOES_LP"),
    ).otherwise(F.col("CAIXA_EQUIVALENTES"))


@per_application
def net_income() -> Column:
    """First non-zero of the controlling-interest and consolidated profit lines."""
    def nonzero(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name))

    return F.coalesce(
        nonzero("LUCRO_CONTROLADORA"),
        nonzero("LUCRO_CONTROLADORA_BCO"),
        nonzero("LUCRO_LIQUIDO"),
        F.col("LUCRO_LIQUIDO_BCO"),
    )


def pivot_changes(current: DataFrame, proposed: DataFrame, tolerance: float = 0.01, accounts=rules.ACCOUNT_COLUMNS) -> DataFrame:
    """Account values that differ between two pivots by more than ``tolerance``.

    One row per company, year and account. A company-year that one pivot lacks
    counts 0 there for every account.
    """
    old = current.select("CNPJ_CIA", "ANO", F.struct(*accounts).alias("_old"))
    new = proposed.select("CNPJ_CIA", "ANO", F.struct(*accounts).alias("_new"))
    pairs = [
        F.struct(
            F.lit(name).alias("CONTA"),
            F.coalesce(F.col("_old")[name], F.lit(0.0)).alias("VALOR_ATUAL"),
            F.coalesce(F.col("_new")[name], F.lit(0.0)).alias("VALOR_PROPOSTO"),
        )
        for name in accounts
    ]
    both = old.join(new, ["CNPJ_CIA", "ANO"], "full").select("CNPJ_CIA", "ANO", F.inline(F.array(*pairs)))
    return both.filter(F.abs(F.col("VALOR_ATUAL") - F.col("VALOR_PROPOSTO")) > tolerance)


def _usage(cases: DataFrame, named: DataFrame) -> DataFrame:
    """How often each rule matches and decides.

    ``cases`` has the numbers of all ``matched`` rules, first one first, a count
    ``n`` and an ``example``; ``named`` has every rule's number and name.
    """
    pairs = cases.select("n", "example", c("matched")[0].alias("by"), F.explode("matched").alias("rule"))
    lost = c("by") != c("rule")
    met = pairs.groupBy("rule", "by").agg(F.sum("n").alias("n"), F.min("example").alias("example"))
    rule = met.groupBy("rule").agg(
        F.sum("n").alias("N_CASOS"),
        F.sum(F.when(~lost, c("n")).otherwise(0)).alias("N_DECIDE"),
        F.max(F.when(lost, F.struct("n", (-c("by")).alias("by")))).alias("_lost"),
        F.min(F.when(lost, c("example"))).alias("EXEMPLO"),
    )
    winner = named.select((-c("rule")).alias("_by"), c("REGRA").alias("VENCIDA_POR"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("N_CASOS", "N_DECIDE")]
    return named.join(rule, "rule", "left").join(winner, c("_lost")["by"] == c("_by"), "left").select("REGRA", *counts, "VENCIDA_POR", "EXEMPLO")


def sector_keyword_usage(sectors: DataFrame, keywords=rules.SECTOR_KEYWORDS) -> DataFrame:
    """How many companies' sector each keyword meets and decides."""
    words = [word for _, group in keywords for word in group]
    hits = F.array_compact(F.array(*[F.when(c("SETOR_ATIV").contains(word), F.lit(i)) for i, word in enumerate(words)]))
    texts = sectors.groupBy("SETOR_ATIV").agg(F.count(F.lit(1)).alias("n"))
    named = sectors.sparkSession.createDataFrame(list(enumerate(words)), "rule int, REGRA string")
    return _usage(texts.select(hits.alias("matched"), "n", c("SETOR_ATIV").alias("example")), named)


def account_rule_usage(facts_with_category: DataFrame, chart: DataFrame, text_rules=rules.TEXT_RULES) -> DataFrame:
    """How many facts each description rule and chart entry meets and decides.

    Facts are first reduced to distinct codes and descriptions per category, so
    each description is cleaned and tested once.
    """
    key = ("CATEGORIA", "CD_CONTA")
    entries = chart.select(*key).distinct()
    number = F.row_number().over(Window.orderBy(*key)) + len(text_rules) - 1  # the chart has a few dozen rows
    entries = entries.select(*key, number.alias("_entry"), F.concat_ws(" ", *key).alias("REGRA"))
    texts = facts_with_category.groupBy(*key, "DS_CONTA").agg(F.count(F.lit(1)).alias("n")).withColumn("_desc", normalise("DS_CONTA"))
    conditions = text_rule_conditions(c("CD_CONTA"), c("_desc"), c("CATEGORIA"), text_rules)
    hits = [F.when(cond, F.lit(i)) for i, (_, cond) in enumerate(conditions)]
    cases = texts.join(F.broadcast(entries.drop("REGRA")), list(key), "left").select(
        F.array_compact(F.array(*hits, c("_entry"))).alias("matched"), "n", c("DS_CONTA").alias("example")
    )
    names = [(i, name) for i, (name, *_) in enumerate(text_rules)]
    named = chart.sparkSession.createDataFrame(names, "rule int, REGRA string").union(entries.select("_entry", "REGRA"))
    return _usage(cases, named)


def unmapped_accounts(candidates: DataFrame) -> DataFrame:
    """Codes left unlabelled, per category, with fact and company counts."""
    return (
        candidates.filter(F.col("CONTA").isNull())
        .groupBy("CATEGORIA", "CD_CONTA")
        .agg(F.count(F.lit(1)).alias("N_FATOS"), F.countDistinct("CNPJ_CIA").alias("N_EMPRESAS"))
    )


def account_tree_check(facts: DataFrame) -> DataFrame:
    """Each filed parent account against the sum of its direct children.

    Every fact is emitted twice, once under its own code and once under its
    parent's code, and one aggregation on (company, year, code) gathers a
    parent with its children: a single shuffle with map-side combining.
    """
    parent = F.regexp_extract(F.col("CD_CONTA"), r"^(.+)\.[^.]+$", 1)
    own = facts.select("CNPJ_CIA", "ANO", "CD_CONTA", F.lit(True).alias("_self"), F.col("VL_CONTA"))
    as_child = facts.select(
        "CNPJ_CIA", "ANO", parent.alias("CD_CONTA"), F.lit(False).alias("_self"), F.col("VL_CONTA")
    ).filter(F.col("CD_CONTA") != "")
    both = own.unionByName(as_child)
    return (
        both.groupBy("CNPJ_CIA", "ANO", "CD_CONTA")
        .agg(
            F.max(F.col("_self").cast("int")).alias("_has_self"),
            F.max(F.when(F.col("_self"), F.col("VL_CONTA"))).alias("VALOR"),
            F.count_if(~F.col("_self")).alias("N_FILHOS"),
            exact_sum(F.when(~F.col("_self"), F.col("VL_CONTA"))).alias("SOMA_FILHOS"),
        )
        .filter((F.col("_has_self") == 1) & (F.col("N_FILHOS") > 0))
        .select(
            "CNPJ_CIA",
            "ANO",
            "CD_CONTA",
            "VALOR",
            "N_FILHOS",
            "SOMA_FILHOS",
            (F.col("VALOR") - F.col("SOMA_FILHOS")).alias("DIFERENCA"),
        )
    )


def registry_coverage(facts: DataFrame, registry: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per filing company: years filed, registry presence, sector count, tickers."""
    years = facts.groupBy("CNPJ_CIA").agg(F.countDistinct("ANO").alias("N_ANOS"))
    sector = normalise("SETOR_ATIV")
    reg = (
        registry.select(strip("CNPJ_CIA").alias("CNPJ_CIA"), F.when(sector != "", sector).alias("_sector"))
        .groupBy("CNPJ_CIA")
        .agg(F.countDistinct("_sector").alias("N_SETORES"))
        .withColumn("_in_registry", F.lit(True))
    )
    tick = tickers.groupBy("CNPJ_CIA").agg(F.count(F.lit(1)).alias("N_TICKERS"))
    return (
        years.join(reg, "CNPJ_CIA", "left")
        .join(tick, "CNPJ_CIA", "left")
        .select(
            "CNPJ_CIA",
            "N_ANOS",
            F.coalesce(F.col("_in_registry"), F.lit(False)).alias("EM_REGISTRO"),
            F.coalesce(F.col("N_SETORES"), F.lit(0)).cast("bigint").alias("N_SETORES"),
            F.coalesce(F.col("N_TICKERS"), F.lit(0)).cast("bigint").alias("N_TICKERS"),
        )
    )
