"""Find licence notices by a positional index of rare licence words.

Each licence template is posted under the rarest word of its key phrase, with
that word's position.  Only where a text holds such a word is the template laid
over it: it is found if every word of its key phrase stands at its own place and
the words in place cover enough of its rarity.  All of this happens within the
row, as DataFrame functions; only the counts of the licence words are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

# Phrases that name a licence, with the label each one gives.
BASE_PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

# Opening words of common notices: text, key phrase within it, label.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted", "mit"),
    ("licensed under the apache license version 2 0", "apache license version", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "general public license version 3", "gpl-3"),
    ("this work is licensed under the gnu general public license version 2", "general public license version 2", "gpl-2"),
    ("gnu lesser general public license", "lesser general public license", "lgpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms", "bsd"),
    ("mozilla public license", "mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc by nc", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc by sa", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "creative commons attribution", "cc-by"),
]

# Runs of these characters separate words: everything in ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _templates() -> list[dict]:
    """Label, words and bounds of the key phrase (``start`` to ``stop``) of every phrase and notice."""
    rows = []
    for text, key, label in [(p, p, name) for p, name in BASE_PHRASES] + NOTICES:
        words, phrase = text.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        rows.append({"base": len(rows) < len(BASE_PHRASES), "label": label, "words": words, "start": start, "stop": start + len(phrase)})
    return rows


def _index(rarity: dict[str, float]) -> tuple[Column, list[str]]:
    """The templates as a constant array, each with its rarest key word (``anchor``) and that word's ``place``; all anchors."""
    entries, anchors = [], set()
    for t in _templates():
        place = max(range(t["start"], t["stop"]), key=lambda i: (rarity[t["words"][i]], i))
        words = [F.struct(F.lit(w).alias("word"), F.lit(i - place).alias("offset"), F.lit(rarity[w]).alias("idf"),
                          F.lit(t["start"] <= i < t["stop"]).alias("in_key")) for i, w in enumerate(t["words"])]
        anchors.add(t["words"][place])
        entries.append(F.struct(
            F.lit(t["base"]).alias("base"), F.lit(t["label"]).alias("label"), F.lit(t["words"][place]).alias("anchor"),
            F.lit(place).alias("place"), F.lit(sum(rarity[w] for w in t["words"])).alias("total"), F.array(*words).alias("words")))
    return F.array(*entries), sorted(anchors)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", min_share: float = 0.6) -> DataFrame:
    """Licence notices of every row: ``key``, ``n_words``, ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  ``n_base`` counts the places where a base phrase stands, and
    ``first_word`` and ``last_word`` are the smallest and largest of their
    starts.  A longer notice counts where its key phrase is complete and its words
    in place hold at least ``min_share`` of its rarity (summed IDF over all rows).  ``score`` is the largest such share, 0 without a
    find.  A null or empty text has no words and empty labels.  Repeated rows
    are judged one by one.
    """
    templates = _templates()
    vocabulary = sorted({w for t in templates for w in t["words"]})

    words = F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS)
    leading = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    trailing = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)

    def hit(word: Column, i: Column) -> Column:
        return F.when(F.lower(word).isin(vocabulary), F.struct(F.lower(word).alias("word"), i.alias("at")))

    hits = F.filter(F.transform("words", hit), lambda h: h.isNotNull())
    # One pass over the texts keeps only their licence words, a small table that is then used twice.
    found = stored(docs.select(F.col(key).alias("key"), words.alias("words"))
                   .select("key", leading.alias("leading"), (F.size("words") - leading - trailing).cast("long").alias("n_words"),
                           hits.alias("hits")))
    # As many counts as the templates have words, whatever the data.
    frequency = {r["word"]: r["count"] for r in
                 found.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()}
    rows = found.count()
    index, anchors = _index({w: math.log((rows + 1) / (frequency.get(w, 0) + 1)) + 1 for w in vocabulary})

    # A text's words that could belong to a template around a hit are among the hits next to it.
    reach = max(len(t["words"]) for t in templates) - 1

    def lay_over(near: Column, at: Column, template: Column) -> Column:
        """The template with its rarest key word at ``at``: which of its words stand in place."""
        placed = F.filter(template.words, lambda w: F.exists(near, lambda h: (h["at"] == at + w.offset) & (h.word == w.word)))
        return F.struct(template.base.alias("base"), template.label.alias("label"), (at - template.place).alias("start"),
                        (F.size(F.filter(placed, lambda w: w.in_key)) == F.size(F.filter(template.words, lambda w: w.in_key))).alias("has_key"),
                        (F.aggregate(placed, F.lit(0.0), lambda total, w: total + w.idf) / template.total).alias("share"))

    def try_templates(h: Column, i: Column) -> Column:
        near = F.slice("hits", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
        laid = F.transform(F.filter(index, lambda t: t.anchor == h.word), lambda t: lay_over(near, h["at"], t))
        return F.when(h.word.isin(anchors), laid)

    tried = F.filter(F.transform("hits", try_templates), lambda laid: laid.isNotNull())
    matches = F.filter(F.flatten(tried), lambda m: m.has_key & (m.base | (m.share >= min_share)))
    judged = found.select("key", "leading", "n_words", matches.alias("matches")).withColumn("base", F.filter("matches", lambda m: m.base))

    def joined(labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return judged.select(
        F.col("key").alias(key), "n_words", F.size("base").cast("long").alias("n_base"),
        (F.array_min("base.start") - F.col("leading")).cast("long").alias("first_word"),
        (F.array_max("base.start") - F.col("leading")).cast("long").alias("last_word"),
        joined("base.label").alias("base_labels"), joined("matches.label").alias("labels"),
        F.least(F.coalesce(F.array_max("matches.share"), F.lit(0.0)), F.lit(1.0)).alias("score"))
