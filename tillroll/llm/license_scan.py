"""License notices in documents: fixed phrases and an exact containment join with notice templates.

Only DataFrame operations are used, over a positional index of the words that
the phrases and templates hold.

- Phrases: places where the words of a phrase stand one after the other.
- Templates: a span of text matches a template when it holds at least
  ``threshold`` of its distinct words. A span begins at any word of the template
  and is as long as the template divided by ``threshold``, so the words must
  stand about as close as in the notice itself, across line breaks too. It must
  hold all words that name the license, for in a short notice the name may be
  the only word that differs, and none that name a more specific one: a notice
  of Attribution-NonCommercial is none of Attribution.

Spans are found in two steps. The text is cut into blocks of two span lengths
that overlap by half, so every span lies whole in one of them. Words are
ordered by their frequency in all documents, rarest first. A block that holds a
match must hold one of the template's first words (prefix filter) and as many
of its words as the threshold asks for (length filter), from that one onwards in
the order (positional filter). In the blocks left, every span is compared in
full, so none that matches is missed.

Null and empty texts hold no words and no notices. Rows with equal ids count
as one document; rows without an id are returned without findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import word_index
from tillroll.llm.word_index import small
from tillroll.workspace import cut_lineage

# Phrases and the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The variants of the Creative Commons licenses: full name and short name.
COMMONS = {
    "Attribution": "BY",
    "Attribution-ShareAlike": "BY-SA",
    "Attribution-NoDerivatives": "BY-ND",
    "Attribution-NonCommercial": "BY-NC",
    "Attribution-NonCommercial-ShareAlike": "BY-NC-SA",
    "Attribution-NonCommercial-NoDerivatives": "BY-NC-ND",
}

# Notices as projects commonly print them, and their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Mozilla Public License, version 2.0": "mpl",
    "All rights reserved": "all-rights-reserved",
} | {
    notice: f"cc-{short.lower()}"
    for name, short in COMMONS.items()
    for notice in (f"This work is licensed under a Creative Commons {name} 4.0 International License", f"Licensed under CC {short} 4.0")
}
# The words of a template that tell its license from others; the rest are told apart by their wording.
NAMES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache",
    "This work is licensed under the GNU General Public License, version 3": "General Public",
    "Mozilla Public License, version 2.0": "Mozilla",
} | {
    notice: name
    for long, short in COMMONS.items()
    for notice, name in (
        (f"This work is licensed under a Creative Commons {long} 4.0 International License", f"Creative Commons {long}"),
        (f"Licensed under CC {short} 4.0", f"CC {short}"),
    )
}


def _phrase_places(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and first word ``pos`` of every place where a phrase stands."""
    words = phrases.select("phrase", "label", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    standing = index.where("doc_id is not null").join(small(words), "word").select("doc_id", "phrase", "label", "size", "place", (F.col("pos") - F.col("place")).alias("pos")).distinct()
    return standing.groupBy("doc_id", "phrase", "label", "size", "pos").count().where("count = size").select("doc_id", "label", "pos")


def _rules(templates: DataFrame, threshold: float) -> DataFrame:
    """Per template: its distinct words, how many are ``needed``, the length of a ``span``, and the words it must and must not hold."""
    own = templates.where("size(words) > 0").select(
        "template", "label", "names",
        F.array_distinct("words").alias("words"),
        F.ceil(F.size(F.array_distinct("words")) * threshold - 1e-9).cast("int").alias("needed"),
        F.floor(F.size("words") / threshold + 1e-9).cast("int").alias("span"),
    )
    more = own.select(F.col("names").alias("more")).distinct()
    narrower = (F.size("names") > 0) & (F.size("more") > F.size("names")) & (F.size(F.array_except("names", "more")) == 0)
    rivals = own.join(F.broadcast(more), narrower).groupBy("template").agg(F.array_distinct(F.flatten(F.collect_list(F.array_except("more", "names")))).alias("rivals"))
    return own.join(F.broadcast(rivals), "template", "left").withColumn("rivals", F.coalesce("rivals", F.array().cast("array<string>")))


def _blocks(postings: DataFrame) -> DataFrame:
    """Each posting in both blocks that hold it."""
    half = F.floor(F.col("pos") / F.col("span"))
    return postings.withColumn("block", F.explode(F.array(half, half - 1)))


def _template_matches(index: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``label`` and the largest share of a template's words in one span, for every block with a match."""
    rules = cut_lineage(_rules(templates, threshold))
    counts = index.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("template").orderBy(F.coalesce("n", F.lit(0)), "word"))
    words = rules.select("template", "span", "needed", F.size("words").alias("size"), F.explode("words").alias("word"))
    ranked = cut_lineage(words.join(small(counts), "word", "left").select("template", "span", "needed", "size", "word", rank.alias("rank")))

    named = index.where("doc_id is not null")
    prefix = _blocks(named.join(small(ranked.where("rank <= size - needed + 1")), "word"))
    candidates = cut_lineage(prefix.groupBy("doc_id", "block", "template").agg(F.min("rank").alias("first")))
    terms = ranked.select("template", "span", "needed", "word", "rank").unionAll(rules.select("template", "span", "needed", F.explode("rivals").alias("word"), F.lit(None).cast("int")))
    held = _blocks(named.join(small(candidates.select("doc_id").distinct()), "doc_id").join(small(terms), "word"))
    held = held.join(small(candidates), ["doc_id", "block", "template"]).where("rank is null or rank >= first")
    full = held.groupBy("doc_id", "block", "template").agg(
        F.collect_set(F.struct("pos", "word")).alias("held"), F.count_distinct(F.when(F.col("rank").isNotNull(), F.col("word"))).alias("common"), F.first("needed").alias("needed")
    )
    full = full.where("common >= needed").drop("common", "needed").join(F.broadcast(rules), "template")

    def share(start):
        inside = F.transform(F.filter("held", lambda x: (x.pos >= start.pos) & (x.pos < start.pos + F.col("span"))), lambda x: x.word)
        common = F.size(F.array_intersect("words", inside))
        fits = (common >= F.col("needed")) & (F.size(F.array_except("names", inside)) == 0) & ~F.arrays_overlap("rivals", inside)
        return F.when(fits, common / F.size("words"))

    starts = F.filter("held", lambda x: F.array_contains("words", x.word))
    return full.select("doc_id", "label", F.array_max(F.transform(starts, share)).alias("share")).where("share is not null")


def scan(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None, threshold: float = 0.8, names: dict[str, str] | None = None) -> DataFrame:
    """Per row: ``n_words``, phrase places (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all ``labels``, and ``score``.

    ``names`` gives, by template, those of its words that a matching span must hold.
    """
    spark = docs.sparkSession
    table = lambda texts, name: spark.createDataFrame([*texts.items()], f"{name} string, label string").withColumn("words", word_index.words(name))
    phrases, templates = table(PHRASES if phrases is None else phrases, "phrase"), table(TEMPLATES if templates is None else templates, "template")
    names = NAMES if names is None else names
    named = spark.createDataFrame([*names.items()], "template string, names string").withColumn("names", word_index.words("names"))
    templates = templates.join(F.broadcast(named), "template", "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    index = word_index.build(docs, phrases.select(F.explode("words").alias("word")).unionAll(templates.select(F.explode("words").alias("word"))))
    base = _phrase_places(index, phrases).select("doc_id", "label", "pos", F.lit(1.0).alias("share"))
    more = _template_matches(index, templates, threshold).select("doc_id", "label", F.lit(None).cast("int").alias("pos"), "share")
    labels = lambda c: F.array_sort(F.collect_set(c))
    found = cut_lineage(
        base.unionAll(more).groupBy("doc_id").agg(
            F.count("pos").alias("n_base"),
            F.min("pos").cast("long").alias("first_word"),
            F.max("pos").cast("long").alias("last_word"),
            labels(F.when(F.col("pos").isNotNull(), F.col("label"))).alias("base_labels"),
            labels("label").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    none = F.array().cast("array<string>")
    return word_index.lengths(index).join(small(found), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
