"""License scan by diagonal voting.

All runs of three words of every document are hashed and joined with the positions of the same runs in
the license templates.  A run at word d of a document and at word t of a template votes for the diagonal
d - t.  Votes of neighbouring diagonals are merged, so that a few inserted or missing words don't break a
match up.  A merged span counts if the words that it has in common with the template cover enough of it and
include those that tell the template from similar ones.  Where spans overlap, the one with most words stays.
A vote is only given if the run's words themselves equal the template's, so a hash can't vote by accident.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.llm.common import bounded_batches, materialize, plain_words, read_table
from mise.session import ship_package

GRAM = 3
#: Phrases that name a license by themselves; only exact occurrences count.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Passages of well-known license notices, each matched by itself.  Words after * tell it from similar ones.
TEMPLATES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of "
        "the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "software",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an "
        "action of contract tort or otherwise arising from out of or in connection with the software or the use or other "
        "dealings in the software",
    ],
    "apache-2": [
        "licensed under the *apache license version *2 0 the license you may not use this file except in compliance with the "
        "license",
        "you may obtain a copy of the license at http www *apache org licenses license *2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
        "as is basis without warranties or conditions of any kind either express or implied",
        "see the license for the specific language governing permissions and limitations under the license",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
        "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed",
        "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary "
        "or consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
        "profits or business interruption however caused and on any theory of liability whether in contract strict liability "
        "or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
        "possibility of such damage",
    ],
    "mpl-2": [
        "this source code form is subject to the terms of the *mozilla public license v *2 0",
        "if a copy of the *mpl was not distributed with this file you can obtain one at http mozilla org mpl *2 0",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a "
        "compiled binary for any purpose commercial or non commercial and by any means",
    ],
    "epl-2": ["made available under the terms of the *eclipse public license v *2 0", "*eclipse public license v *2 0"],
    "cc0": ["*cc0 1 0 universal", "dedicated to the public domain under *cc0", "*creative *commons *zero"],
    "all-rights-reserved": ["all rights reserved"],
}
#: GNU licenses: the word that names each, and its versions.  A passage without a version gets the bare label.
for _label, _word, _versions in (("gpl", "", ("2", "3")), ("lgpl", "*lesser ", ("2 1", "3")), ("agpl", "*affero ", ("3",))):
    _name = f"gnu {_word}general public license"
    _free = (f"this program is free software you can redistribute it and or modify it under the terms of the {_name} as published "
             "by the free software foundation")
    TEMPLATES[_label] = [
        _free,
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        f"warranty of merchantability or fitness for a particular purpose see the {_name} for more details",
        f"you should have received a copy of the {_name} along with this program",
    ]
    for _version in _versions:
        _marked = "*" + _version.replace(" ", " *")
        TEMPLATES[f"{_label}-{_version.replace(' ', '.')}"] = [
            f"licensed under the {_name} version {_marked}",
            f"{_free} either version {_marked} of the license or at your option any later version",
            f"{_name} version {_marked}" + {"2": " june 1991", "2 1": " february 1999", "3": ""}[_version],  # the title
            *(template.format(f"*{_label}v{_version}") for template in ("under the {}", "the {} license", "license is {}")),
        ]
#: Creative Commons licenses differ in their names only, which are written in several ways.
_NC, _SA = ("*noncommercial", "*non *commercial"), ("*sharealike", "*share *alike")
_ND = ("*noderivatives", "*no *derivatives", "*noderivs", "*no *derivs", "*no *derivative *works")
for _label, _terms in {"cc-by": (), "cc-by-nc": (_NC,), "cc-by-sa": (_SA,), "cc-by-nd": (_ND,), "cc-by-nc-sa": (_NC, _SA),
                       "cc-by-nc-nd": (_NC, _ND)}.items():
    TEMPLATES[_label] = [" ".join(["*creative *commons *attribution", *written]) for written in product(*_terms)]
    if _terms:  # the short name; that of cc-by alone would be a part of all others
        TEMPLATES[_label].append(" ".join("*" + word for word in _label.split("-")))
#: Identifiers that source files state in a line of their own.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "MPL-2.0": "mpl-2", "ISC": "isc", "Unlicense": "unlicense",
    "EPL-2.0": "epl-2", "CC0-1.0": "cc0", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3", "AGPL-3.0": "agpl-3",
    "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc",
}
for _identifier, _label in SPDX.items():
    _words = plain_words(_identifier)
    TEMPLATES[_label].append(" ".join(["spdx license identifier", *("*" + word.decode() for word in _words)]))
#: Least share of a template's words that a span must match, and the most that neighbouring diagonals lie apart.
MIN_COVERAGE = 0.8
MAX_GAP = 2
#: Most runs that a task hands on at a time, so that a very long text takes no more memory than others.
PIECE = 1 << 16


def word_hashes(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array([*words, None], dtype=object)[:-1], categorize=False)


def gram_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of every three consecutive words."""
    a, b, c = hashes[:-2], hashes[1:-1], hashes[2:]
    x = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9) + c
    return x ^ (x >> np.uint64(31))


def template_grams(spark: SparkSession) -> DataFrame:
    """(gram, template_run, template, label, is_phrase, template_words, needed, at) for every run of the built-in templates."""
    rows = []
    texts = [*((t, label, True) for t, label in PHRASES.items()),
             *((t, label, False) for label, passages in TEMPLATES.items() for t in passages)]
    for i, (text, label, is_phrase) in enumerate(texts):
        words, needed = plain_words(text), [at for at, word in enumerate(text.split()) if word.startswith("*")]
        for at, gram in enumerate(gram_hashes(word_hashes(words)).view(np.int64).tolist()):
            rows.append((gram, b" ".join(words[at:at + GRAM]).decode(), i, label, is_phrase, len(words), needed, at))
    return spark.createDataFrame(rows, "gram long, template_run string, template int, label string, is_phrase boolean, "
                                       "template_words int, needed array<int>, at int")


def _runs(row: int, words: list[bytes]) -> Iterator[tuple]:
    """(row, n_words, pos, gram, run) in pieces; the first position, -1, stands for the text itself."""
    n = max(len(words) - GRAM + 1, 0)
    grams = np.concatenate([np.zeros(1, np.uint64), gram_hashes(word_hashes(words))[:n]])
    for start in range(-1, n, PIECE):
        pos = np.arange(start, min(start + PIECE, n))
        runs = [b" ".join(words[p:p + GRAM]) if p >= 0 else b"" for p in pos.tolist()]
        yield np.full(len(pos), row), np.full(len(pos), len(words)), pos, grams[pos + 1], runs


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_words, pos, gram, run) of every run; a text's first row is there even if it has none."""

    def joined(ids: pa.Array, pieces: list[tuple]) -> pa.RecordBatch:
        row, n_words, pos, gram = (np.concatenate([p[k] for p in pieces]) for k in range(4))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), pa.array(n_words, pa.int64()), pa.array(pos, pa.int64()), pa.array(gram.view(np.int64)),
             pa.array([run for p in pieces for run in p[4]], pa.string())], ["id", "n_words", "pos", "gram", "run"])

    for batch in bounded_batches(batches, 1 << 20):
        pieces, held = [], 0
        for row, text in enumerate(batch.column(1).to_pylist()):
            for piece in _runs(row, plain_words(text)):
                pieces.append(piece)
                held += len(piece[2])
                if held >= PIECE:
                    yield joined(batch.column(0), pieces)
                    pieces, held = [], 0
        if pieces:
            yield joined(batch.column(0), pieces)


def _without_beaten(spans: DataFrame) -> DataFrame:
    """``spans`` without those most of whose words belong to a span of another template that has more words.

    Phrases neither beat nor are beaten.
    """
    spans = materialize(spans.withColumn("span", F.monotonically_increasing_id()), "license-spans")
    score = F.struct(F.size("words").alias("n"), "coverage")
    words = spans.where("not is_phrase").select("id", "span", score.alias("score"), F.explode("words").alias("word"))
    best = F.max("score").over(Window.partitionBy("id", "word"))
    beaten = (words.withColumn("is_best", (F.col("score") == best).cast("int"))
              .groupBy("span").agg(F.avg("is_best").alias("share")).where("share < 0.5"))
    return spans.join(beaten, "span", "left_anti")


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row, n_words, label, is_phrase, start, coverage) of every verified span.

    Every document also has one span without a label, so that documents without a license are listed.
    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters; null has none.  Rows that share an
    id, or have none, are told apart by ``row``.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.struct(F.col(id_col).alias("own"), F.monotonically_increasing_id().alias("row")).alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    grams = texts.mapInArrow(_grams, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, pos long, gram long, run string")
    templates = F.broadcast(template_grams(docs.sparkSession))  # about a thousand rows, fixed in this module
    same = (grams["gram"] == templates["gram"]) & (grams["run"] == templates["template_run"]) & (grams["pos"] >= 0)
    votes = (grams.join(templates, same, "left").where("pos < 0 or template is not null")
             .withColumn("diagonal", F.col("pos") - F.col("at"))
             .groupBy("id", "template", "label", "is_phrase", "template_words", "needed", "diagonal")
             .agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("at")))
    # A phrase needs every run on one diagonal; other templates merge diagonals at most MAX_GAP apart.
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_GAP)
    merged = (votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
              .groupBy("id", "template", "label", "is_phrase", "template_words", "needed", "span")
              .agg(F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"),
                   F.flatten(F.collect_list("at")).alias("at"),
                   F.flatten(F.collect_list(F.transform("at", lambda i: i + F.col("diagonal")))).alias("pos")))

    def covered(runs: str) -> Column:
        return F.array_distinct(F.flatten(F.transform(runs, lambda i: F.sequence(i, i + GRAM - 1))))

    verified = (merged.withColumn("matched", covered("at")).withColumn("coverage", F.size("matched") / F.col("template_words"))
                .where(F.col("template").isNull() | (F.size(F.array_except("needed", "matched")) == 0)
                       & (F.col("coverage") >= F.when(F.col("is_phrase"), 1.0).otherwise(MIN_COVERAGE)))
                .select("id", "n_words", "label", "is_phrase", "start", "coverage", covered("pos").alias("words")))
    return _without_beaten(verified).select(
        F.col("id.own").alias(id_col), "id.row", "n_words", "label", "is_phrase", F.greatest("start", F.lit(0)).alias("start"), "coverage")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, with the places of the naming phrases and the best match's coverage."""
    phrase = F.col("is_phrase")
    labels = lambda only: F.array_join(F.array_sort(F.collect_set(only)), ",")
    return license_spans(read_table(spark, folder, "documents")).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"), F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row")
