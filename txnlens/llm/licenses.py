"""Licence texts inside documents: named licences, and passages of the licences themselves.

Passages are found as an exact set-similarity join between blocks of documents and licence templates.
All words are ordered by how many documents hold them, rarest first. A block that has enough of a
template's words must share one of the template's few rarest words, so only those are joined; lengths
and the places of the shared word rule out most other pairs before any sets are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences, and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages that mark a licence text, with the label of the licence. At most HALF_BLOCK words each.
TEMPLATES = {
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at. Unless required by "
              "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
              "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
              "permissions and limitations under the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. Redistributions in binary form must reproduce the above copyright notice",
    "cc-by": "You are free to share, copy and redistribute the material in any medium or format, and to adapt, remix, transform, and build "
             "upon the material for any purpose, even commercially. You must give appropriate credit, provide a link to the license, and "
             "indicate if changes were made.",
    "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope "
           "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
           "PARTICULAR PURPOSE.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
           "with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                 "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                 "commercial or non-commercial, and by any means.",
}

#: Share of a template's different words that a block must have.
CONTAINMENT = 0.8
#: A block is two neighbouring stretches of so many words, so a passage of that length is never cut in two.
HALF_BLOCK = 100

#: All that stands between words: ASCII other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case, each between two spaces of its own; '' without any."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), GAPS, "  "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def _count_words(spaced: Column) -> Column:
    return ((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def _spaced(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())


def _named_licences(words: str) -> list[Column]:
    """n_words, n_base, first_word, last_word and the base labels, from a column of spaced words."""
    text, total = F.col(words), _count_words(F.col(words))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        spaced = _spaced(phrase)
        found = text.contains(spaced)
        without = F.octet_length(F.replace(text, F.lit(spaced), F.lit("")))
        counts.append(F.when(found, (F.octet_length(text) - without) / len(spaced)).otherwise(0).cast("long"))
        firsts.append(F.when(found, _count_words(F.substring_index(text, spaced, 1))))
        lasts.append(F.when(found, total - _count_words(F.substring_index(text, spaced, -1)) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return [total.alias("n_words"), reduce(Column.__add__, counts).alias("n_base"), F.least(*firsts).alias("first_word"),
            F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base")]


def _template_words(templates: dict[str, str]) -> dict[str, frozenset[str]]:
    words = {label: "".join(c if c.isalnum() else " " for c in text.lower()).split() for label, text in templates.items()}
    too_long = [label for label, own in words.items() if not 0 < len(own) <= HALF_BLOCK]
    if too_long:
        raise ValueError(f"templates must have 1 to {HALF_BLOCK} words: {too_long}")
    return {label: frozenset(own) for label, own in words.items()}


def word_order(docs: DataFrame, words: frozenset[str]) -> list[str]:
    """``words`` by the number of documents that hold them, rarest first; of equal ones by themselves."""
    own = F.array_intersect(F.array(*map(F.lit, sorted(words))), F.split(F.trim(spaced_words(F.col("text"))), "  "))
    n_docs = {r["word"]: r["n"] for r in docs.select(F.explode(own).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(words, key=lambda word: (n_docs.get(word, 0), word))


def scan_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: the licences that it names, and those whose passages it has.

    ``n_base`` counts the places that name a licence, which begin at the words ``first_word`` to
    ``last_word`` (from 0, null without any). ``base_labels`` lists these licences, ``labels`` those of
    matching passages, too. ``score`` is the best share of a template's words in a block, and 1 where a
    licence is named. Null and empty texts have no words. Repeated rows stay; other columns are not
    read. ``templates`` are few and short, so their words go to every task.
    """
    sets = _template_words(templates)
    order = word_order(docs, frozenset().union(*sets.values()))
    place = {word: i for i, word in enumerate(order)}
    need = {label: math.ceil(CONTAINMENT * len(own)) for label, own in sets.items()}
    least = min(need.values())
    rare = []
    for label, own in sets.items():
        ranked = sorted(own, key=place.__getitem__)
        rare += [(word, label, i, need[label], ranked) for i, word in enumerate(ranked[:len(ranked) - need[label] + 1])]
    rare_words = docs.sparkSession.createDataFrame(rare, "word string, label string, at int, need int, template array<string>")

    read = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), spaced_words(F.col("text")).alias("words"))
    halves = read.select("doc_id", "row", *_named_licences("words"), F.regexp_extract_all("words", F.lit(rf"(?: [^ ]++ ){{1,{HALF_BLOCK}}}+"), 0).alias("half"))
    following = F.slice("half", F.lit(2), F.greatest(F.size("half"), F.lit(1)))
    known = F.array(*map(F.lit, order))  # an intersection keeps this order, so blocks come sorted by rarity
    blocks = F.transform(F.arrays_zip(F.col("half").alias("a"), following.alias("b")), lambda pair: F.array_intersect(
        known, F.split(F.concat(pair["a"], F.coalesce(pair["b"], F.lit(""))), "  ?")))
    rich = halves.withColumn("block", F.explode_outer(F.filter(blocks, lambda block: F.size(block) >= least))).drop("half")
    # No template word beyond this prefix of a block can be the first that it shares with a matching template.
    prefix = F.slice("block", F.lit(1), F.size("block") - (least - 1))
    probes = rich.select("*", F.posexplode_outer(prefix).alias("j", "word"))
    left_over = F.least(F.size("template") - F.col("at"), F.size("block") - F.col("j"))
    found = probes.join(F.broadcast(rare_words), "word", "left").withColumn(
        "share", F.when(left_over >= F.col("need"), F.size(F.array_intersect("block", "template")) / F.size("template")))
    is_match = F.col("share") >= CONTAINMENT
    own = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    matched = found.groupBy("row", *own).agg(F.collect_set(F.when(is_match, F.col("label"))).alias("more"), F.max(F.when(is_match, F.col("share"))).alias("share"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return matched.select(*own[:-1], listed(F.col("base")).alias("base_labels"), listed(F.concat("base", "more")).alias("labels"),
                          F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
