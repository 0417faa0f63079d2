"""Licence phrases and notices in documents, by an exact set-similarity join."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

#: What stands between lower-cased words; every character beyond ASCII counts as a letter.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that must stand consecutively, and the label they give.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices found by their words in any order, and the label they give.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-text",
    "redistribution and use in source and binary forms are permitted": "bsd-text",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-full",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-full",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied see the license for the specific language governing permissions": "apache-full",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-full",
}
#: Share of a notice's words that a block must hold.
CONTAINMENT = 0.8
#: A notice's words are looked for within this many times its length, counted from each of them, and within so many words at least.
SPREAD, BLOCK_WORDS = 1.5, 32
#: Words of a text that are compared at a time; blocks may reach into those after them.
SECTION_WORDS = 1024


def _templates(texts: dict[str, str], containment: float, exact: bool, counts: dict[str, int]) -> list[tuple]:
    """Index rows of templates: one for each token of the prefix in which every match must have a token.

    Tokens are ordered from the rarest in the corpus on. A block that holds ``need`` of a
    template's n tokens holds one of its n - need + 1 rarest.
    """
    rows = []
    for text, label in texts.items():
        words = text.split()
        ranked = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        need = ceil(containment * len(ranked) - 1e-9)
        length = len(words) if exact else max(BLOCK_WORDS, ceil(SPREAD * len(words)))
        rows += [(w, i, words.index(w), words, ranked, need, length, label, exact) for i, w in enumerate(ranked[: len(ranked) - need + 1])]
    return rows


def words_of(text: str | Column) -> Column:
    """Lower-cased words of a text column."""
    return F.filter(F.split(F.lower(text), BETWEEN), lambda w: w != "")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Every match of a template in the whole texts: ``place`` (row hash), ``label``, ``exact``, ``start`` and ``containment``.

    Phrases are templates that must be contained whole, in consecutive words from
    ``start`` on; notices match blocks of ``SPREAD`` times their length that hold ``containment`` of
    their distinct words and begin with one of them, at ``start``. Only blocks around a
    template's rare prefix tokens are compared, and only if the tokens left from that
    one on, and the block's length, still allow the threshold. Long texts are compared in
    sections, so that memory does not depend on the number of matches.
    """
    spark = docs.sparkSession
    texts = docs.filter("text is not null").select(F.xxhash64("doc_id", "text").alias("place"), words_of("text").alias("words"))
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.split()})
    tokens = texts.select(F.explode("words").alias("token")).filter(F.col("token").isin(vocabulary))
    counts = dict(tokens.groupBy("token").count().collect())  # as many rows as the templates have words
    templates = _templates(phrases, 1.0, True, counts) + _templates(notices, containment, False, counts)
    index = spark.createDataFrame(templates, "token string, rank int, at int, phrase array<string>, ranked array<string>, need int, length int, label string, exact boolean")
    reach = SECTION_WORDS + max(row[6] for row in templates) - 1
    firsts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(SECTION_WORDS))
    sections = F.transform(firsts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, reach).alias("words")))
    parts = texts.select("place", F.explode(sections).alias("section")).select("place", "section.first", "section.words")
    hits = parts.select("*", F.posexplode("words").alias("pos", "token")).join(F.broadcast(index), "token")
    around = F.sequence(F.greatest(F.col("pos") - F.col("length") + 1, F.lit(0)), F.col("pos"))
    begun = F.filter(around, lambda i: F.array_contains("ranked", F.get("words", i)))
    blocks = F.when(F.col("exact"), F.array(F.col("pos") - F.col("at"))).otherwise(begun)
    found = hits.select("*", F.explode(blocks).alias("begin")).filter(F.col("begin").between(0, SECTION_WORDS - 1))
    found = found.filter(F.least(F.size("ranked") - F.col("rank"), F.size("words") - F.col("begin")) >= F.col("need"))
    block = F.slice("words", F.col("begin") + 1, F.col("length"))
    shared = F.size(F.array_intersect("ranked", block))
    matched = F.when(F.col("exact"), block == F.col("phrase")).otherwise(shared >= F.col("need"))
    start = (F.col("first") + F.col("begin")).cast("long")
    return found.filter(matched).select("place", "label", "exact", start.alias("start"), (shared / F.size("ranked")).alias("containment")).distinct()


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def licence_report(docs: DataFrame) -> DataFrame:
    """Licence findings of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else NULL), ``base_labels`` and
    ``labels`` (with those of notices; sorted, comma-joined), and ``score``, the greatest
    containment found. A NULL text counts as empty; repeated rows get equal results;
    an empty table gives an empty result; other columns are ignored.
    """
    base = F.col("exact")
    found = scan(docs).groupBy("place").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        _joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"), _joined(F.collect_set("label")).alias("labels"), F.max("containment").alias("score"),
    )
    n_words = F.size(words_of(F.coalesce("text", F.lit("")))).cast("long")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("place"), n_words.alias("n_words")).join(found, "place", "left")
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return rows.select("doc_id", "n_words", *(F.coalesce(c, F.lit(none[c])).alias(c) if c in none else F.col(c) for c in found.columns[1:]))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings of all documents."""
    return licence_report(read_table(spark, tables_dir, "documents"))
