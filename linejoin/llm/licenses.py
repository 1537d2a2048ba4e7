"""Licence notices in whole texts, found by ordered signature rules.

Texts are read as words, so punctuation and line breaks don't matter. A rule
is a regular expression over words with a label and a priority. It is only
tried where its first word stands, and texts without any such word are passed
over. Where detections overlap, one that lies within another of higher rank is
dropped. Everything runs in built-in SQL functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that always count, wherever their words stand in a row, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, first word of the licence's name, and the rest of the name as a pattern over words.
LICENSES = (
    ("mit", "mit", "(?: x11)?"),
    ("apache-2", "apache", "(?: software)?(?: licen[cs]e)?(?: version)? 2(?: 0)?"),
    ("apache-1", "apache", " software licen[cs]e(?: version)? 1(?: [01])?"),
    ("gpl-2", "gnu", " (?:general public licen[cs]e|gpl)(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gnu", " (?:general public licen[cs]e|gpl)(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "gpl", " ?v?(?:ersion)? ?2(?: 0)?"),
    ("gpl-3", "gpl", " ?v?(?:ersion)? ?3(?: 0)?"),
    ("lgpl-2.1", "gnu", " (?:lesser|library) general public licen[cs]e(?: version)? 2(?: 1)?"),
    ("lgpl-3", "gnu", " lesser general public licen[cs]e(?: version)? 3(?: 0)?"),
    ("agpl-3", "gnu", " affero general public licen[cs]e(?: version 3(?: 0)?)?"),
    ("fdl", "gnu", " free documentation licen[cs]e"),
    ("bsd-2-clause", "bsd", " 2 clause"),
    ("bsd-3-clause", "bsd", " 3 clause"),
    ("bsd-2-clause", "simplified", " bsd"),
    ("bsd-3-clause", "new", " bsd"),
    ("mpl-2", "mozilla", " public licen[cs]e(?: version)? 2(?: 0)?"),
    ("epl-1", "eclipse", " public licen[cs]e(?: version)? 1(?: 0)?"),
    ("epl-2", "eclipse", " public licen[cs]e(?: version)? 2(?: 0)?"),
    ("cddl", "common", " development and distribution licen[cs]e"),
    ("cc0", "cc0", "(?: 1 0)?"),
    ("cc-by", "cc", " by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", " by sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", " by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", " by nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", " by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", " by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative", " commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", " commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", " commons attribution non ?commercial(?: [1-4] [05])?"),
    ("isc", "isc", ""),
    ("zlib", "zlib", "(?: libpng)?"),
    ("boost-1", "boost", " software licen[cs]e(?: version)?(?: 1 0)?"),
    ("artistic-2", "artistic", " licen[cs]e 2(?: 0)?"),
    ("eupl", "european", " union public licen[cs]e"),
    ("ofl", "sil", " open font licen[cs]e"),
    ("psf", "python", " software foundation licen[cs]e"),
    ("unlicense", "unlicense", ""),
    ("odbl", "open", " database licen[cs]e"),
)
#: How a notice names its licence: priority, first word, pattern up to the name.
GRANTS = (
    (90, "licensed", " under (?:the )?(?:terms of the )?"),
    (90, "released", " under (?:the )?(?:terms of the )?"),
    (90, "distributed", " under (?:the )?(?:terms of the )?"),
    (85, "available", " under (?:the )?(?:terms of the )?"),
    (80, "under", " (?:the )?(?:terms of the )?"),
    (95, "spdx", " licen[cs]e identifier "),
)
_PUBLISHED = " general public licen[cs]e as published by the free software foundation(?: inc)?(?: either)?(?: version| v)"
#: Standard headers, and sentences that stand in the licences' own texts: label, first word, rest.
LICENSE_TEXTS = (
    ("gpl-1", "gnu", f"{_PUBLISHED} ?1"),
    ("gpl-2", "gnu", f"{_PUBLISHED} ?2"),
    ("gpl-3", "gnu", f"{_PUBLISHED} ?3"),
    ("lgpl-2", "gnu", f" library{_PUBLISHED} ?2(?: 0)?"),
    ("lgpl-2.1", "gnu", f" lesser{_PUBLISHED} ?2(?: 1)?"),
    ("lgpl-3", "gnu", f" lesser{_PUBLISHED} ?3"),
    ("agpl-3", "gnu", f" affero{_PUBLISHED} ?3"),
    ("mit", "permission", " is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1", "permission", " is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "permission", " to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", " and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("zlib", "altered", " source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", " software released into the public domain"),
    ("mpl-2", "mozilla", " public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
)
#: Names that leave the version open; a notice that holds one and says more outranks it.
OPEN_NAMES = (
    ("gpl", "gnu", " (?:general public licen[cs]e|gpl)"),
    ("gpl", "gpl", ""),
    ("lgpl", "gnu", " (?:(?:lesser|library) general public licen[cs]e|lgpl)"),
    ("lgpl", "lgpl", ""),
    ("agpl", "gnu", " (?:affero general public licen[cs]e|agpl)"),
    ("agpl", "agpl", ""),
    ("bsd", "bsd", "(?: style)? licen[cs]es?"),
    ("apache", "apache", "(?: software)? licen[cs]e"),
    ("mpl", "mozilla", " public licen[cs]e"),
    ("epl", "eclipse", " public licen[cs]e"),
    ("artistic", "artistic", " licen[cs]e"),
    ("cc", "creative", " commons licen[cs]e"),
)
#: Notices that grant nothing or name no single licence.
OTHER_NOTICES = (
    ("all-rights-reserved", 60, "all", " rights reserved"),
    ("public-domain", 70, "public", " domain dedication"),
    ("public-domain", 70, "dedicated", " to the public domain"),
    ("proprietary", 70, "proprietary", " and confidential"),
    ("proprietary", 60, "unauthorized", " copying of this file"),
)
#: Characters a notice may span.
LONGEST = 200
_END = "(?= |$)"


def signature_rules() -> list[tuple[str, int, str, str, bool]]:
    """All rules as label, priority, first word, pattern from the first word on, and whether it always counts."""
    rules = [(label, 100, phrase.split()[0], phrase, True) for phrase, label in BASE_PHRASES.items()]
    for label, word, rest in LICENSES:
        rules += [(label, rank, grant, f"{grant}{between}{word}{rest}(?: licen[cs]e)?", False) for rank, grant, between in GRANTS]
        named = "(?: licen[cs]e)?" if "licen[cs]e" in rest or "gpl" in word + rest else " licen[cs]e"
        rules.append((label, 50, word, f"{word}{rest}{named}", False))
    rules += [(label, 75, word, word + rest, False) for label, word, rest in LICENSE_TEXTS]
    rules += [(label, 40, word, word + rest, False) for label, word, rest in OPEN_NAMES]
    rules += [(label, rank, word, word + rest, False) for label, rank, word, rest in OTHER_NOTICES]
    return [(label, rank, word, f"^ ({pattern}){_END}", base) for label, rank, word, pattern, base in rules]


def _n_words(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """``carry`` columns with the licence notices of every whole text.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z. ``n_words`` counts them; ``n_base`` counts the places of the base
    phrases, ``first_word`` and ``last_word`` are the first and last of their
    starts. ``base_labels`` and ``labels`` list distinct labels in order, the
    latter also those of the other rules; ``score`` is the highest priority
    found, from 0 to 1. ``detections`` holds every notice that stays. A null
    or empty text has no words and no notices; repeated rows are alike.
    """
    rules = signature_rules()
    names = ("label", "rank", "word", "pattern", "base")
    rows = json.dumps([dict(zip(names, (r[0], r[1], f" {r[2]}", *r[3:]), strict=True)) for r in rules])
    table = F.from_json(F.lit(rows), "array<struct<label:string,rank:int,word:string,pattern:string,base:boolean>>")
    first_words = f"(?= (?:{'|'.join(sorted({r[2] for r in rules}))}){_END})"
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col("text of this row"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    found = docs.select(*[docs[f"`{c}`"] for c in carry], docs[text].alias("text of this row"))
    found = found.withColumn("words", F.rtrim(F.concat(F.lit(" "), F.ltrim(spaced)))).drop("text of this row")
    found = found.withColumn("n_words", _n_words(F.col("words")).cast("long"))
    parts = F.when(F.col("words").rlike(first_words), F.split("words", first_words)).otherwise(F.array().cast("array<string>"))
    found = found.withColumn("parts", parts)
    starts = F.aggregate(
        F.col("parts"),
        F.struct(F.lit(0).alias("at"), F.lit(1).alias("char"), F.array().cast("array<struct<start:int,part:string>>").alias("all")),
        lambda s, p: F.struct(
            (s["at"] + _n_words(p)).alias("at"),
            (s["char"] + F.length(p)).alias("char"),
            F.concat(s["all"], F.array(F.struct(s["at"].alias("start"), F.substring("words", s["char"], F.lit(LONGEST)).alias("part")))).alias("all"),
        ),
        lambda s: s["all"],
    )

    def matches(place: Column) -> Column:
        hits = F.filter(table, lambda r: F.startswith(place["part"], r["word"]) & F.regexp_like(place["part"], r["pattern"]))
        return F.transform(hits, lambda r: F.struct(
            r["label"].alias("label"), r["rank"].alias("rank"), r["base"].alias("base"), place["start"].alias("start"),
            (place["start"] + _n_words(F.regexp_substr(place["part"], r["pattern"]))).alias("end"),
        ))

    found = found.withColumn("all", F.flatten(F.transform(starts, matches))).drop("parts")

    def outranked(d: Column) -> Column:
        return F.exists("all", lambda e: (e["start"] <= d["start"]) & (e["end"] >= d["end"]) & (
            (e["rank"] > d["rank"]) | ((e["rank"] == d["rank"]) & (e["end"] - e["start"] > d["end"] - d["start"]))
        ))

    found = found.withColumn("detections", F.filter("all", lambda d: d["base"] | ~outranked(d))).drop("all")
    base = F.filter("detections", lambda d: d["base"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")

    return found.select(
        *carry, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["rank"])), F.lit(0)) / 100).cast("double").alias("score"),
        "detections",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"]).drop("detections")
