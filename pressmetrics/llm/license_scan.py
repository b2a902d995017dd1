"""License notices in documents, found by an exact set-similarity join with short templates.

A block is a window of consecutive words; windows overlap by half.  A block meets a template
when it contains a given share of the template's words.  Words are ordered by how often they
occur in all documents, rarest first.  A block that meets a template must contain one of the
template's few rarest words, enough template words in all, and enough of them from that word
on; only blocks that pass these filters are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressmetrics.session import cut_lineage


WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHARE = 0.9

# Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual wordings of license notices, and their labels; order and gaps don't matter.
NOTICES = {
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under the gnu general public license version 3": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license version 2 0": "mpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "dedicated to the public domain": "public-domain",
}


def text_words(text: Column) -> Column:
    """The lower-cased words of a text: runs of digits, Latin letters and all characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def license_blocks(marks: DataFrame, templates: dict[str, str], share: float) -> DataFrame:
    """Blocks that contain ``share`` of a template's distinct words, as an exact join.

    ``marks`` has ``doc_id`` and ``marks``, an array of (``at``, ``word``) for each word that
    some template uses.  Returns ``doc_id``, ``block``, ``template``, ``overlap`` (share of
    its words) and ``held`` (the block's marks).
    """
    spark = marks.sparkSession
    stride = max(len(t.split()) for t in templates)
    # One count for each word of the templates.
    counts = dict(marks.select(F.explode("marks.word").alias("word")).groupBy("word").count().collect())
    words = sorted({w for t in templates for w in t.split()}, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(words)}
    prefixes = []
    for template in templates:
        ranks = sorted({rank[w] for w in template.split()})
        needed = math.ceil(share * len(ranks) - 1e-9)
        prefixes += [(r, place, template, ranks, needed) for place, r in enumerate(ranks[: len(ranks) - needed + 1])]
    anchors = sorted({p[0] for p in prefixes})
    lookup = spark.createDataFrame(prefixes, "first int, place int, template string, ranks array<int>, needed int")

    ranked = F.map_from_arrays(F.array(*map(F.lit, words)), F.array(*map(F.lit, range(len(words)))))
    has_anchor = F.exists("marks", lambda m: m["word"].isin([words[a] for a in anchors]))
    spread = marks.where(has_anchor).select("doc_id", F.explode("marks").alias("mark"))
    own = F.floor(F.col("mark.at") / stride)
    placed = spread.select("doc_id", "mark", F.explode(F.array(own, own - 1)).alias("block")).where("block >= 0 or mark.at < 0")
    blocks = (placed.withColumn("rank", F.element_at(ranked, F.col("mark.word")))
              .groupBy("doc_id", "block").agg(F.array_sort(F.collect_set("rank")).alias("present"), F.collect_list("mark").alias("held")))
    # Only the first word that block and template share, in the common order, starts a comparison.
    started = (blocks.withColumn("first", F.explode(F.filter("present", lambda r: r.isin(anchors))))
               .join(F.broadcast(lookup), "first"))
    after = F.size("present") - F.array_position("present", F.col("first")) + 1
    enough = (F.size("present") >= F.col("needed")) & (F.least(F.size("ranks") - F.col("place"), after) >= F.col("needed"))
    common = F.array_intersect("ranks", "present")
    return (started.where(enough).withColumn("common", common)
            .where((F.size("common") >= F.col("needed")) & (F.array_min("common") == F.col("first")))
            .select("doc_id", "block", "template", (F.size("common") / F.size("ranks")).alias("overlap"), "held",
                    F.lit(stride).alias("stride")))


def phrase_places(held: Column, phrase: Column) -> Column:
    """Where the words of a phrase stand one after the other among the marks of a block."""
    words = F.split(phrase, " ")
    first = F.filter(held, lambda m: m["word"] == words[0])
    follows = lambda start: F.forall(F.sequence(F.lit(0), F.size(words) - 1), lambda k: F.exists(
        held, lambda m: (m["at"] == start["at"] + k) & (m["word"] == F.get(words, k))))
    return F.transform(F.filter(first, follows), lambda m: m["at"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  share: float = SHARE) -> DataFrame:
    """License phrases and notices of every document.

    ``docs`` has ``doc_id`` (long, unique) and ``text``.  Returns ``doc_id``, ``n_words``,
    ``places`` (sorted word numbers, from 0, at which a phrase starts), ``phrase_labels``,
    ``labels`` (those of phrases and notices) and ``score`` (the largest share of a template
    that the document contains, if it meets one; else 0).

    A phrase counts wherever its words stand consecutively, also across lines.  A notice
    counts where a block contains ``share`` of its words.  A null text is empty; documents
    without a match have empty arrays and the score 0.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    vocabulary = sorted({w for t in (*phrases, *notices) for w in t.split()})
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words(F.col("text").cast("string")).alias("words"))
    marks = F.filter(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))),
                     lambda m: m.isNotNull())
    made = cut_lineage(words.select("doc_id", F.size("words").cast("long").alias("n_words"), marks.alias("marks")))

    exact = license_blocks(made, phrases, 1.0)
    # A place belongs to the block in whose first half it lies, so none counts twice.
    places = F.filter(phrase_places(F.col("held"), F.col("template")), lambda at: F.floor(at / F.col("stride")) == F.col("block"))
    exact = exact.select("doc_id", "template", "overlap", places.alias("places")).where("size(places) > 0")
    near = license_blocks(made, notices, share).select("doc_id", "template", "overlap", F.array().cast("array<int>").alias("places"))

    def label(of: dict[str, str]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for pair in of.items() for x in pair]), F.col("template"))

    found = exact.withColumn("phrase_label", label(phrases)).withColumn("label", F.col("phrase_label")).unionByName(
        near.withColumn("phrase_label", F.lit(None).cast("string")).withColumn("label", label(notices)))
    found = found.groupBy("doc_id").agg(
        F.array_sort(F.flatten(F.collect_list("places"))).alias("places"), F.array_sort(F.collect_set("phrase_label")).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("overlap").alias("score"))
    none = F.array().cast("array<string>")
    return made.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("places", F.array().cast("array<int>")).alias("places"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
