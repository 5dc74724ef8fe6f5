"""Secrets in texts, found through an inverted index of trigrams.

From each rule's regular expression follows a Boolean query over trigrams that
every match must contain, such as ``tok AND oke AND ken``. The index holds, for
each trigram that occurs in some query, the documents it occurs in. Intersecting
these postings leaves the few documents where a rule can match; only there is its
expression run. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GAP = "\0"  # any text, or none


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Runs of at least the named length equal the runs of any length that are long enough.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"ghp_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _texts(nodes, most: int = 64) -> set[str]:
    """What a match can look like: literal texts with gaps, one per alternative."""
    found = {""}
    for op, value in nodes:
        if op is ops.LITERAL:
            part = {chr(value)}
        elif op is ops.SUBPATTERN:
            part = _texts(value[3], most)
        elif op is ops.BRANCH:
            part = set().union(*(_texts(branch, most) for branch in value[1]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            low, high, inner = value
            part = _texts(inner, most) if low or high == 1 else {_GAP}
            if high > 1:
                # Each repetition may take another alternative; what follows the eighth can be anything.
                part = _chained([part] * min(low, 8) + [{_GAP}] * (high > min(low, 8)), most)
            elif not low:
                part = part | {""}
        else:
            part = {_GAP}
        found = _chained([found, part], most)
    return found


def _chained(parts: list[set[str]], most: int) -> set[str]:
    """All ways to take one text of each part in turn; a gap if there are too many."""
    found = {""}
    for part in parts:
        found = {a + b for a, b in product(found, part)}
        if len(found) > most:
            found = {_GAP}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of which every match satisfies one, each a set of lower-case trigrams it must contain.

    None if some match needs no trigram, so that an index can't help.
    """
    alternatives = {
        frozenset(run[i : i + 3] for run in text.lower().split(_GAP) for i in range(len(run) - 2)) for text in _texts(parser.parse(pattern))
    }
    if frozenset() in alternatives:
        return None
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: one row per trigram and document that holds it, in either case."""
    held = F.transform(F.array(F.lower(text_col)), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))[0]
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``kinds``, the indexed rules whose trigram query the document satisfies."""
    clauses = [(rule.kind, n, t, len(clause)) for rule in rules for n, clause in enumerate(trigram_query(rule.pattern) or []) for t in sorted(clause)]
    if not clauses:
        return docs.sparkSession.createDataFrame([], "doc_id long, kinds array<string>")
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, of int")
    met = (
        postings(docs, sorted({c[2] for c in clauses}), id_col, text_col)
        .join(F.broadcast(wanted), "trigram")  # a row per trigram of the rules
        .groupBy("doc_id", "kind", "clause", "of").agg(F.count_distinct("trigram").alias("held"))
        .where("held = of")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the leftmost matches that don't overlap, in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = part["match"].isNotNull() & (F.length(part["value"]) >= rule.least)
        return F.struct(F.coalesce(end, start).alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, kind, end) by start, then by the rules' order.

    Offsets count code points, the end is exclusive. Null and empty texts have
    none. Rows that repeat an id are each searched whole; rows without an id are
    searched for every rule. A column already named ``secrets`` is replaced.
    """
    found = candidates(docs, rules, id_col, text_col).select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    each = []
    for order, rule in enumerate(rules):
        spans = _matches(F.coalesce(F.col(text_col), F.lit("")), rule, order)
        if trigram_query(rule.pattern) is not None:
            spans = F.when(F.array_contains("_kinds", rule.kind) | F.col(id_col).isNull(), spans).otherwise(none)
        each.append(spans)
    return docs.join(found, F.col(id_col) == F.col("_candidate"), "left").withColumn("secrets", F.array_sort(F.concat(*each))).drop("_candidate", "_kinds")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replaces the ``secrets`` that ``find_secrets`` located by ``mark``; overlapping ones are cut out once."""

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        text = F.when(fresh, F.concat(state["text"], F.substring(text_col, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    kept = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut)
    clean = F.concat(kept["text"], F.substring(text_col, kept["at"] + 1, F.length(text_col)))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text_col)))


def _told(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(_told(F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))).cast("binary"), 256).alias("base_sha256"), _told(F.col("secrets")).alias("spans"),
    )
