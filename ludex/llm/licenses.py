"""Licence families named in texts, by a trained paragraph classifier.

Every line of a text is a paragraph, judged in overlapping windows, so that a
notice inside it is found.  A softmax regression over its word
n-grams (one and two words) gives the probability of each licence family and
of "unknown".  The probabilities are calibrated on examples left out of the
fit, and a paragraph counts only if its family is likely enough and its words
also agree with one of that family's templates, including what sets that
template apart from other families.  A relative of a family, such as another
public licence, is therefore unknown.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table

UNKNOWN = "unknown"
#: Documents whose lines serve as examples of the unknown class, and lines taken of them.
SAMPLE_DOCS, SAMPLE_LINES = 200, 2000

#: Usual notices of each family.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction",
            "Released under the MIT License.", "SPDX-License-Identifier: MIT"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License.",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
            "This work is licensed under the GNU General Public License, version 3.",
            "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": ("This library is free software; you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License", "Licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."),
    "CC-BY-SA": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0."),
    "CC-BY-NC": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                 "License.", "Licensed under CC BY-NC 4.0."),
    "CC-BY-ND": ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                 "License.", "Licensed under CC BY-ND 4.0."),
    "CC-BY-NC-SA": ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                    "International License.", "Licensed under CC BY-NC-SA 4.0."),
    "CC-BY-NC-ND": ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License.", "Licensed under CC BY-NC-ND 4.0."),
    "CC0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work.", "Released under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"),
    "AGPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation",
             "Licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", "Released under the ISC License.", "SPDX-License-Identifier: ISC"),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse "
                "Public License 2.0", "Licensed under the Eclipse Public License 2.0.",
                "SPDX-License-Identifier: EPL-2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",
                  "Released under the Unlicense.", "SPDX-License-Identifier: Unlicense"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",
                "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license", "SPDX-License-Identifier: BSL-1.0"),
}

#: Sentences with licence words that grant nothing.
NOT_LICENCES = (
    "The driver's license was renewed last week.", "She studied at MIT and worked in Boston.",
    "A licensed electrician must check the work.", "The apache helicopter landed at the base.",
    "The general public is invited to the open day.", "Please read the license before you continue.",
    "Version 2.0 of the software was released under pressure.", "They work under the terms of a new contract.",
    "The fishing license costs four dollars.", "Creative people share common goals.",
    "Free software is released every month.", "The foundation published a public report.")

_WORDS = re.compile(r"[^\W_]+")


def ngrams(line: str) -> set[str]:
    words = _WORDS.findall(line.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))}


@dataclass
class LicenceModel:
    families: list[str]
    numbers: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[set[str]]]
    #: Of each template the n-grams that no other family has.
    marks: dict[str, list[set[str]]]
    temperature: float = 1.0
    least: float = 0.5
    agreement: float = 0.6

    def logits(self, grams: set[str]) -> np.ndarray:
        known = [self.numbers[g] for g in grams if g in self.numbers]
        # Words never seen in training speak for the unknown class, as their own feature.
        strange = (len(grams) - len(known)) / max(1, len(grams))
        return self.bias + self.weights[known].sum(0) / max(1, len(known)) ** 0.5 + strange * self.weights[-1]

    def classify(self, line: str) -> tuple[str, float, float]:
        """(family or unknown, its probability, agreement with its closest template)."""
        grams = ngrams(line)
        odds = self.logits(grams) / self.temperature
        odds = np.exp(odds - odds.max())
        best = int(odds.argmax())
        family, sure = self.families[best], float(odds[best] / odds.sum())
        close = max((len(grams & t) / max(1, min(len(grams), len(t))) for t, own in zip(
            self.templates.get(family, []), self.marks.get(family, []), strict=True)
            if 2 * len(grams & own) >= len(own)), default=0.0)
        if family == UNKNOWN or sure < self.least or close < self.agreement:
            return UNKNOWN, sure, close
        return family, sure, close


#: Words in a window and between the starts of two: a notice lies wholly inside one not much longer.
WINDOWS = ((8, 2), (16, 3), (40, 7))


def notices(words: list[str], model: LicenceModel, pairs: set[tuple[str, str]]) -> list[tuple[str, float, float]]:
    """(family, probability, agreement) of each notice inside a line.

    Of overlapping windows the one that fits its template best counts.
    ``pairs`` has the word pairs of all templates.
    """
    met = np.cumsum([0, *(p in pairs for p in zip(words, words[1:], strict=False))])
    if met[-1] < min(2, len(words) - 1):
        return []
    fits = []
    for k, (size, step) in enumerate(WINDOWS):
        if k and WINDOWS[k - 1][0] >= len(words):
            break  # the last window was the whole line
        starts = np.append(np.arange(0, max(1, len(words) - size), step), max(0, len(words) - size))
        ends = np.minimum(starts + size, len(words))
        for k in np.flatnonzero(met[ends - 1] - met[starts] >= min(max(2, size // 5), len(words) - 1)):
            start, end = int(starts[k]), int(ends[k])
            piece = " ".join(words[start:end])
            family, sure, close = model.classify(piece)
            if family != UNKNOWN:
                grams = ngrams(piece)
                shared = max(len(grams & t) for t in model.templates[family])
                fits.append((1.5 * shared - 0.5 * len(grams), sure, start, end, family, close))
    found: list[tuple] = []
    for fit in sorted(fits, reverse=True):
        if all(fit[3] <= f[2] or fit[2] >= f[3] for f in found):
            found.append(fit)
    return [(f[4], f[1], f[5]) for f in sorted(found, key=lambda f: f[2])]


def _examples(background: list[str], seed: int) -> list[tuple[str, str]]:
    """Templates, parts of them and templates inside other words; background lines and their mixes."""
    rng = random.Random(seed)
    filler = [w for line in background for w in line.split()] or ["the", "and", "of"]
    made = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = text.split()
            for _ in range(25):
                size = rng.randint(max(1, len(words) * 2 // 3), len(words)) if len(words) > 12 else len(words)
                at = rng.randint(0, len(words) - size)
                around = [rng.choice(filler) for _ in range(rng.choice((0, 0, 1, 3)))]
                made.append((" ".join(around + words[at:at + size]), family))
    made += [(line, UNKNOWN) for line in background]
    made += [(text, UNKNOWN) for text in NOT_LICENCES for _ in range(10)]
    rng.shuffle(made)
    return made


def train_licence_model(background: list[str], seed: int = 3, rounds: int = 300) -> LicenceModel:
    """Fit on four fifths of the made examples; calibrate on the rest."""
    made = _examples(background, seed)
    cut = len(made) * 4 // 5
    templates = {f: [ngrams(t) for t in texts] for f, texts in TEMPLATES.items()}
    # Only n-grams of licence-like texts get weights of their own.
    grams = sorted(set().union(*(g for t in templates.values() for g in t), *map(ngrams, NOT_LICENCES)))
    marks = {f: [t.difference(*(x for other, found in templates.items() if other != f for x in found)) for t in texts]
             for f, texts in templates.items()}
    families = [*TEMPLATES, UNKNOWN]
    model = LicenceModel(families, {g: i for i, g in enumerate(grams)},
                         np.zeros((len(grams) + 1, len(families))), np.zeros(len(families)), templates, marks)
    x = np.zeros((len(made), len(grams) + 1))
    y = np.zeros((len(made), len(families)))
    for row, (line, family) in enumerate(made):
        found = ngrams(line)
        known = [model.numbers[g] for g in found if g in model.numbers]
        x[row, known] = 1 / max(1, len(known)) ** 0.5
        x[row, -1] = (len(found) - len(known)) / max(1, len(found))
        y[row, families.index(family)] = 1
    for _ in range(rounds):
        p = np.exp(x[:cut] @ model.weights + model.bias)
        slope = (p / p.sum(1, keepdims=True) - y[:cut]) / cut
        model.weights -= 20 * (x[:cut].T @ slope + 1e-5 * model.weights)
        model.bias -= 5 * slope.sum(0)
    odds, truth = x[cut:] @ model.weights + model.bias, y[cut:]

    def loss(temperature: float) -> float:
        scaled = odds / temperature
        scaled = scaled - scaled.max(1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(1)) - (scaled * truth).sum(1)).mean())

    model.temperature = min((0.3, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss)
    return model


def find_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """One row per document: doc_id, families (sorted) and the licence paragraphs found.

    ``paragraphs`` has the line number, family, probability and agreement with
    the closest template.  Null and empty texts name no licence.  Without a
    ``model`` one is fitted, with lines of at most SAMPLE_DOCS documents, chosen
    by a hash of doc_id, as background: the first 20 lines of each, up to 400
    characters of a line and SAMPLE_LINES in all.  Only doc_id and text are read.
    """
    if model is None:
        chosen = [r[0] for r in docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            SAMPLE_DOCS).collect()]
        line = F.explode(F.slice(F.split("text", "\n"), 1, 20)).alias("line")
        rows = docs.where(F.col("doc_id").isin(chosen)).select("doc_id", line).where(
            "NOT lower(line) RLIKE 'licen|spdx'").orderBy("doc_id", "line").select(
            F.substring("line", 1, 400)).limit(SAMPLE_LINES).collect() if chosen else []
        model = train_licence_model([r[0] for r in rows])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("line", pa.int64()), ("family", pa.string()),
                               ("probability", pa.float64()), ("agreement", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        # A notice has word pairs of its template.
        pairs = {tuple(g.split()) for t in judge.templates.values() for grams in t for g in grams if " " in g}
        for batch in batches:
            found = []
            for text in batch.column(1):
                rows = []
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    parts = _WORDS.findall(line.lower())
                    named = notices(parts, judge, pairs) if parts else []
                    rows += [{"line": number, "family": family, "probability": sure, "agreement": close}
                             for family, sure, close in named]
                found.append(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()),
                 pa.array([sorted({r["family"] for r in rows}) for rows in found], pa.list_(pa.string())),
                 pa.array(found, kind)], names=["doc_id", "families", "paragraphs"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, families array<string>, paragraphs array<struct<"
             "line: long, family: string, probability: double, agreement: double>>")


def find_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"))
