"""License statements in texts, found by ordered signature rules.

A signature is a regular expression over a text's lower-case words, each
followed by one space. Its keyword, the word marked with ``@``, decides where it
is tried at all: a text without any keyword costs one look at its words, and
elsewhere only the signatures of the keyword at hand are matched, against the
few words around it. Detections that overlap are resolved by priority: one that
lies within another of the same or a better level is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
REACH = 24  # words before and after its keyword that a signature may cover

# Levels, best first, and how sure a detection of each is.
TEXT, TAG, NOTICE, NAME = range(4)
CERTAINTY = (1.0, 0.95, 0.9, 0.6)


@dataclass(frozen=True)
class Signature:
    """A rule: what it stands for, its expression, its level, and whether its detections always stay."""

    label: str
    pattern: str
    level: int
    fixed: bool = False

    @property
    def keyword(self) -> str:
        return re.search(r"@(\w+)", self.pattern)[1]


# Phrases that are reported wherever they stand.
PHRASES = (
    ("mit", "under the mit @license"),
    ("apache-2", "@apache license version 2"),
    ("cc-by-nc", "@cc by nc"),
)

# How licenses are called.
NAMES = (
    ("mit", r"mit @license"),
    ("mit", r"mit @licence"),
    ("mit", r"@expat license"),
    ("mit-0", r"mit no @attribution(?: license)?"),
    ("apache-1", r"@apache (?:software )?license (?:version )?1 [01]"),
    ("apache-2", r"@apache (?:software )?license (?:version )?2(?: 0)?"),
    ("apache-2", r"@apache 2(?: 0)? licen[cs]e"),
    ("apache", r"@apache (?:software )?licen[cs]e"),
    ("bsd-2-clause", r"(?:2|two) clause @bsd(?: license)?"),
    ("bsd-2-clause", r"simplified @bsd(?: license)?"),
    ("bsd-2-clause", r"@freebsd license"),
    ("bsd-3-clause", r"(?:3|three) clause @bsd(?: license)?"),
    ("bsd-3-clause", r"(?:new|revised|modified) @bsd(?: license)?"),
    ("bsd-4-clause", r"(?:4|four) clause @bsd(?: license)?"),
    ("bsd-4-clause", r"original @bsd(?: license)?"),
    ("0bsd", r"zero clause @bsd(?: license)?"),
    ("bsd", r"@bsd (?:style )?licen[cs]e"),
    ("gpl-1", r"@gnu general public licen[cs]e (?:version |v)?1(?: 0)?"),
    ("gpl-2", r"@gnu general public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("gpl-3", r"@gnu general public licen[cs]e (?:version |v)?3(?: 0)?"),
    ("gpl", r"@gnu general public licen[cs]e"),
    ("gpl-2", r"@gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-2", r"@gplv2"),
    ("gpl-3", r"@gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl-3", r"@gplv3"),
    ("gpl", r"(?:gnu )?@gpl"),
    ("lgpl-2", r"@gnu library general public licen[cs]e(?: version 2(?: 0)?)?"),
    ("lgpl-2.1", r"@gnu lesser general public licen[cs]e (?:version |v)?2 1"),
    ("lgpl-3", r"@gnu lesser general public licen[cs]e (?:version |v)?3(?: 0)?"),
    ("lgpl", r"@gnu lesser general public licen[cs]e"),
    ("lgpl-2.1", r"@lgpl (?:version |v)?2 1"),
    ("lgpl-2.1", r"@lgplv2 1"),
    ("lgpl-3", r"@lgpl (?:version |v)?3(?: 0)?"),
    ("lgpl-3", r"@lgplv3"),
    ("lgpl", r"(?:gnu )?@lgpl"),
    ("agpl-3", r"gnu @affero general public licen[cs]e(?: (?:version |v)?3(?: 0)?)?"),
    ("agpl-3", r"(?:gnu )?@agpl(?: (?:version |v)?3(?: 0)?)?"),
    ("agpl-3", r"@agplv3"),
    ("gfdl", r"@gnu free documentation licen[cs]e(?: version 1 [123])?"),
    ("gfdl", r"@gfdl"),
    ("mpl-1.1", r"@mozilla public licen[cs]e (?:version |v)?1 1"),
    ("mpl-2", r"@mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("mpl", r"@mozilla public licen[cs]e"),
    ("mpl-2", r"@mpl (?:version |v)?2(?: 0)?"),
    ("epl-1", r"@eclipse public licen[cs]e (?:version |v)?1(?: 0)?"),
    ("epl-2", r"@eclipse public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("epl", r"@eclipse public licen[cs]e"),
    ("edl-1", r"@eclipse distribution licen[cs]e(?: version 1(?: 0)?)?"),
    ("cddl-1", r"common development and @distribution licen[cs]e(?: version 1 [01])?"),
    ("cddl-1", r"@cddl(?: (?:version )?1 [01])?"),
    ("cpl-1", r"common public licen[cs]e @version 1(?: 0)?"),
    ("cpal-1", r"common public @attribution licen[cs]e(?: version 1(?: 0)?)?"),
    ("eupl", r"@european union public licen[cs]e(?: version 1 [012])?"),
    ("eupl", r"@eupl(?: 1 [012])?"),
    ("cc0", r"@cc0(?: 1 0)?(?: universal)?"),
    ("cc0", r"creative @commons zero"),
    ("cc-by", r"@cc by(?: [1-4] [05])?"),
    ("cc-by-sa", r"@cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", r"@cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", r"@cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", r"@cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", r"@cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", r"creative @commons attribution(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-sa", r"creative @commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", r"creative @commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", r"creative @commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", r"creative @commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-nd", r"creative @commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: international| unported)?"),
    ("cc", r"creative @commons licen[cs]e"),
    ("isc", r"isc @license"),
    ("zlib", r"@zlib(?: libpng)? licen[cs]e"),
    ("libpng", r"@libpng licen[cs]e"),
    ("bsl-1", r"@boost software licen[cs]e(?: version 1(?: 0)?)?"),
    ("busl-1.1", r"business @source licen[cs]e(?: (?:version )?1 1)?"),
    ("sspl-1", r"server side public @license(?: (?:version |v)?1)?"),
    ("elastic-2", r"@elastic licen[cs]e(?: (?:version )?2(?: 0)?)?"),
    ("artistic-1", r"@artistic licen[cs]e (?:version )?1(?: 0)?"),
    ("artistic-2", r"@artistic licen[cs]e (?:version )?2(?: 0)?"),
    ("artistic", r"@artistic licen[cs]e"),
    ("psf-2", r"python @software foundation licen[cs]e(?: version 2)?"),
    ("psf-2", r"@psf licen[cs]e"),
    ("php-3", r"@php licen[cs]e(?: version 3(?: 01?)?)?"),
    ("ruby", r"@ruby licen[cs]e"),
    ("ofl-1.1", r"@sil open font licen[cs]e(?: version 1 [01])?"),
    ("unlicense", r"the @unlicense"),
    ("wtfpl", r"@wtfpl"),
    ("beerware", r"beer ?ware @license"),
    ("ms-pl", r"@microsoft public licen[cs]e"),
    ("ms-rl", r"@microsoft reciprocal licen[cs]e"),
    ("odbl-1", r"open @database licen[cs]e(?: (?:version |v)?1(?: 0)?)?"),
    ("pddl-1", r"public domain @dedication and licen[cs]e(?: version 1(?: 0)?)?"),
    ("odc-by-1", r"open data commons @attribution licen[cs]e(?: version 1(?: 0)?)?"),
    ("openrail", r"@openrail(?: m)?(?: licen[cs]e)?"),
    ("w3c", r"@w3c software (?:notice and )?licen[cs]e"),
    ("openssl", r"@openssl licen[cs]e"),
    ("ncsa", r"university of illinois @ncsa open source licen[cs]e"),
    ("postgresql", r"@postgresql licen[cs]e"),
    ("public-domain", r"released into the public @domain"),
    ("public-domain", r"dedicated to the public @domain"),
    ("public-domain", r"in the public @domain"),
)

# What stands after "SPDX-License-Identifier:", as words.
IDENTIFIERS = (
    ("mit", "mit"), ("mit-0", "mit 0"), ("apache-1", "apache 1 [01]"), ("apache-2", "apache 2 0"), ("0bsd", "0bsd"),
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause"), ("isc", "isc"),
    ("gpl-1", "gpl 1 0(?: only| or later)?"), ("gpl-2", "gpl 2 0(?: only| or later)?"), ("gpl-3", "gpl 3 0(?: only| or later)?"),
    ("lgpl-2", "lgpl 2 0(?: only| or later)?"), ("lgpl-2.1", "lgpl 2 1(?: only| or later)?"), ("lgpl-3", "lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "agpl 3 0(?: only| or later)?"), ("gfdl", "gfdl 1 [123](?: only| or later)?"), ("mpl-1.1", "mpl 1 1"), ("mpl-2", "mpl 2 0"),
    ("epl-1", "epl 1 0"), ("epl-2", "epl 2 0"), ("cddl-1", "cddl 1 [01]"), ("cpl-1", "cpl 1 0"), ("eupl", "eupl 1 [012]"),
    ("cc0", "cc0 1 0"), ("cc-by", "cc by [1-4] [05]"), ("cc-by-sa", "cc by sa [1-4] [05]"), ("cc-by-nd", "cc by nd [1-4] [05]"),
    ("cc-by-nc", "cc by nc [1-4] [05]"), ("cc-by-nc-sa", "cc by nc sa [1-4] [05]"), ("cc-by-nc-nd", "cc by nc nd [1-4] [05]"),
    ("zlib", "zlib"), ("libpng", "libpng(?: 2 0)?"), ("bsl-1", "bsl 1 0"), ("busl-1.1", "busl 1 1"), ("sspl-1", "sspl 1 0"),
    ("elastic-2", "elastic 2 0"), ("artistic-1", "artistic 1 0"), ("artistic-2", "artistic 2 0"), ("psf-2", "psf 2 0"),
    ("php-3", "php 3 01?"), ("ofl-1.1", "ofl 1 1"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"),
    ("odbl-1", "odbl 1 0"), ("pddl-1", "pddl 1 0"), ("odc-by-1", "odc by 1 0"), ("w3c", "w3c"), ("openssl", "openssl"), ("ncsa", "ncsa"),
    ("postgresql", "postgresql"),
)

# Sentences of the license texts themselves.
SENTENCES = (
    ("mit", r"permission is hereby @granted free of charge to any person obtaining a copy of this software"),
    ("mit", r"the above copyright notice and this permission notice @shall be included in all copies"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby @granted"),
    ("bsd", r"@redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"neither the name of (?:\S+ ){1,8}nor the names of its @contributors may be used to endorse"),
    ("bsd-4-clause", r"all @advertising materials mentioning features or use of this software must display"),
    ("apache-2", r"licensed under the apache license version 2 0 the license you may not use this file except in @compliance with the license"),
    ("apache-2", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free @irrevocable copyright license"),
    ("gpl", r"this program is free software you can @redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2", r"@gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", r"@gnu general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl", r"this library is free software you can @redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3", r"gnu @affero general public license as published by the free software foundation either version 3 of the license"),
    ("gfdl", r"permission is granted to copy distribute and or modify this @document under the terms of the gnu free documentation license"),
    ("mpl-1.1", r"the contents of this file are subject to the @mozilla public license version 1 1"),
    ("mpl-2", r"this source code form is subject to the terms of the @mozilla public license v 2 0"),
    ("epl-1", r"the accompanying program is provided under the terms of this eclipse public license @agreement"),
    ("cddl-1", r"the contents of this file are subject to the terms of the common development and @distribution license"),
    ("bsl-1", r"permission is hereby @granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held @liable"),
    ("unlicense", r"this is free and @unencumbered software released into the public domain"),
    ("wtfpl", r"do what the @fuck you want to public license"),
    ("beerware", r"if we meet some day and you think this stuff is worth it you can buy me a @beer"),
    ("ofl-1.1", r"this font software is @licensed under the sil open font license version 1 1"),
    ("cc0", r"has dedicated the work to the public domain by @waiving all of his or her rights"),
    ("artistic-2", r"you are permitted to use the standard version and create and use modified versions for any @purpose without restriction"),
    ("psf-2", r"psf hereby grants @licensee a nonexclusive royalty free world wide license"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written @agreement"),
    ("proprietary", r"this software is proprietary and @confidential"),
    ("proprietary", r"@unauthorized copying of this file via any medium is strictly prohibited"),
    ("all-rights-reserved", r"all rights @reserved"),
)

_GRANT = "(?:licensed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of the )?"

SIGNATURES = (
    *(Signature(label, phrase, NAME, fixed=True) for label, phrase in PHRASES),
    *(Signature(label, sentence, TEXT) for label, sentence in SENTENCES),
    *(Signature(label, f"@spdx license identifier {words}", TAG) for label, words in IDENTIFIERS),
    *(Signature(label, _GRANT + name, NOTICE) for label, name in NAMES),
    *(Signature(label, name, NAME) for label, name in NAMES),
)


def words_of(text: Column) -> Column:
    """Lower-case words of a text; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _surroundings(words: Column, keywords: list[str]) -> Column:
    """Every keyword's position, itself and the words around it, with ``@`` before the keyword."""
    places = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(keywords), i)))

    def around(i: Column) -> Column:
        first = F.greatest(i - REACH, F.lit(0))
        before, after = F.slice(words, first + 1, i - first), F.slice(words, i + 1, REACH + 1)
        text = F.concat(F.lit(" "), F.array_join(before, " "), F.lit(" @"), F.array_join(after, " "), F.lit(" "))
        return F.struct(i.alias("at"), F.get(words, i).alias("keyword"), text.alias("around"))

    return F.transform(places, around)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(places: DataFrame, signatures: tuple[Signature, ...]) -> DataFrame:
    """One row per text, signature and place where it matches; offsets count words."""
    rules = places.sparkSession.createDataFrame(
        [(s.keyword, f"(?<= ){s.pattern}(?= )", s.label, s.level, s.fixed, order) for order, s in enumerate(signatures)],
        "keyword string, pattern string, label string, level int, fixed boolean, rule int",
    )
    found = (
        places.select("doc_id", "_text", F.inline("places"))
        .join(F.broadcast(rules), "keyword")  # a few hundred rows
        .withColumn("match", F.regexp_substr("around", F.col("pattern")))
        .where("match IS NOT NULL")
    )
    start = F.col("at") - _spaces(F.substring_index("match", "@", 1))
    return found.select(
        "doc_id", "_text", start.alias("start"), (start + _spaces(F.col("match")) + 1).alias("end"), "label", "level", "fixed", "rule"
    ).distinct()


def _resolved(found: DataFrame) -> DataFrame:
    """Without detections that lie within one of the same or a better level; fixed ones stay."""
    earlier = (
        Window.partitionBy("doc_id", "_text")
        .orderBy("start", F.desc("end"), "level", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = [F.max(F.when(F.col("level") <= level, F.col("end"))).over(earlier) for level in range(len(CERTAINTY))]
    covered = F.coalesce(F.get(F.array(*reached), F.col("level")) >= F.col("end"), F.lit(False))
    return found.withColumn("_covered", covered).where("fixed OR NOT _covered").drop("_covered")


def find_licenses(
    docs: DataFrame, signatures: tuple[Signature, ...] = SIGNATURES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``licenses`` of every row of ``docs``.

    ``licenses`` is an array of (start, end, label, level, fixed), in words from
    0 with an exclusive end, ordered by start. Null and empty texts have no words
    and no licenses. Repeated rows are returned as often as they occur, rows
    without an id too. Other columns are ignored.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("_text"), words_of(F.col(text_col)).alias("words"))
    keywords = sorted({s.keyword for s in signatures})
    places = materialise(
        words.select("doc_id", "_text", F.size("words").cast("long").alias("n_words"), _surroundings(F.col("words"), keywords).alias("places")),
        "license_places",
    )
    kept = _resolved(_detections(places.where(F.size("places") > 0), signatures))
    licenses = kept.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "label", "level", "fixed"))).alias("licenses")
    )
    none = F.array().cast(licenses.schema["licenses"].dataType)
    return places.join(licenses, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of")), "left").select(
        "doc_id", "n_words", F.coalesce("licenses", none).alias("licenses")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with the places of the fixed phrases and how sure the surest detection is."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    fixed = F.filter("licenses", lambda x: x["fixed"])
    starts = F.transform(fixed, lambda x: x["start"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    certainty = F.array_max(F.transform("licenses", lambda x: F.get(F.array(*map(F.lit, CERTAINTY)), x["level"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size(fixed).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(fixed).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(certainty, F.lit(0.0)).alias("score"),
    )
