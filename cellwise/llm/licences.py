"""Licence notices in texts, found by votes for the diagonal on which a template lies.

Every pair of consecutive words of every document is joined with the pairs of
all templates.  A meeting at word ``i`` of the text and word ``j`` of the
template votes for the diagonal ``i - j``, which is where the template would
begin.  Short phrases must get all their votes on one diagonal.  For long
notices neighbouring diagonals are merged, because words added or left out
shift the rest, and the span found is checked for how much of the notice it
really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.texts import blocks, gram_hashes, read_table, split_words, word_hash

GRAM = 2
PHRASE_WORDS = 8  # templates of fewer words must be there in full
LEAST_VOTES = 3  # of a diagonal of a long notice
SLACK = 4  # words by which neighbouring diagonals differ at most
LEAST_SHARE = 0.6  # of a long notice and of the span where it was found
MOST_WORDS = 100_000  # of all templates, which are broadcast


class Template(NamedTuple):
    label: str
    text: str
    base: bool = False


# Phrases that name a licence.
PHRASES = [
    Template("gpl", "GNU General Public License", True),
    Template("apache", "Apache License", True),
    Template("cc-by", "CC BY", True),
    Template("mit", "MIT License", True),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
]

# The passages by which licences ask to be recognised in a file.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
             "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
             "files (the \"Software\"), to deal in the Software without restriction"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _positions(spark: SparkSession, templates: list[Template]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        words = np.array(word_hash(template.text), np.uint64)
        if len(words) < GRAM:
            raise ValueError(f"a template needs at least {GRAM} words: {template.text!r}")
        grams = gram_hashes(words, GRAM).view(np.int64).tolist()
        rows += [(gram, place, (number, template.label, template.base, len(grams), len(words) < PHRASE_WORDS)) for place, gram in enumerate(grams)]
    if len(rows) > MOST_WORDS:
        raise ValueError(f"the templates have more than {MOST_WORDS} words")
    return spark.createDataFrame(rows, "gram long, place int, template struct<number:int,label:string,base:boolean,size:int,whole:boolean>")


def _word_pairs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, at, gram``: every pair of words by its first word, and a row without ``gram`` where ``at`` is the number of words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.data, block.offsets)
            grams = gram_hashes(words.hashes, GRAM)
            inside = np.flatnonzero(words.text[: len(grams)] == words.text[GRAM - 1:][: len(grams)])
            counts = words.counts
            row = np.concatenate([words.text[inside], np.arange(len(counts))])
            at = np.concatenate([words.position[inside], counts]).astype(np.int32)
            gram = pa.chunked_array([pa.array(grams[inside].view(np.int64)), pa.nulls(len(counts), pa.int64())]).combine_chunks()
            yield pa.RecordBatch.from_arrays([block.rows.column("id").take(pa.array(row)), pa.array(at), gram], ["id", "at", "gram"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInArrow(rows, T.StructType([own.schema["id"], T.StructField("at", T.IntegerType()), T.StructField("gram", T.LongType())]))


def licence_places(docs: DataFrame, templates: list[Template] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, places`` for each document; a place has ``label, base, start, end, share``.

    ``start`` and ``end`` (exclusive) count words from 0; ``share`` is the part of the template that was found.
    Null and wordless texts have no words and no places; rows with one id are one document.
    """
    positions = F.broadcast(_positions(docs.sparkSession, templates or PHRASES + NOTICES))
    met = (_word_pairs(docs, id_col, text_col).join(positions, "gram", "left")
           .where(F.col("template").isNotNull() | F.col("gram").isNull()))
    diagonals = met.groupBy("id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("found"), F.min("at").alias("start"), F.max("at").alias("at"))
    whole, size = F.col("template.whole"), F.col("template.size")
    enough = F.size("found") >= F.when(whole, size).otherwise(LEAST_VOTES)
    in_order = W.partitionBy("id", "template").orderBy("diagonal")
    apart = whole | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK)
    runs = (diagonals.where(enough | F.col("template").isNull())
            .withColumn("fresh", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("fresh").over(in_order)))
    spans = runs.groupBy("id", "template", "run").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"), F.min("start").alias("start"), F.max("at").alias("last"))
    share = F.col("found") / F.greatest(size, F.col("last") - F.col("start") + 1)
    place = F.struct("template.label", "template.base", F.col("start").cast("long").alias("start"),
                     (F.col("last") + GRAM).cast("long").alias("end"), share.alias("share"))
    return spans.groupBy(F.col("id").alias(id_col)).agg(
        F.max(F.when(F.col("template").isNull(), F.col("last"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(share >= LEAST_SHARE, place))).alias("places"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document names a licence, and under which licences it seems to stand."""
    found = licence_places(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
