"""Licence notices in documents, found by a trained paragraph classifier and confirmed by templates.

A notice stands in one line or is wrapped over several lines that follow each other;
comment marks don't matter. Wherever enough of a template is found, a sparse logistic
regression over word n-grams (one model per licence family, see ``toxicity``) scores
those lines. Beside the families stands an unknown class, whose strength is calibrated on
held-out paragraphs, so that the probabilities add up to 1 and mean what they say. A
notice counts only if the model and the template name the same family.

The models learn from the templates, shortened and set among ordinary paragraphs, and
from ordinary paragraphs that resemble no template. Null and empty texts hold no notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import ASCII_NON_WORD, byte_table, shingle_hashes, text_blocks, word_hashes, word_starts
from postpulse.llm.toxicity import FEATURE_BITS, Ftrl, document_features

#: The sentences by which each family of licences is usually declared.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "CC": ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Reserved": ["All rights reserved", "All rights are reserved", "All other rights reserved",
                 "Alle Rechte vorbehalten", "Todos los derechos reservados", "Tous droits réservés",
                 "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
                 "without the prior written permission of the publisher"],
}
#: About this many documents are drawn for ordinary paragraphs, and at most this many paragraphs are used.
BACKGROUND_DOCUMENTS = 1_000
BACKGROUND_PARAGRAPHS = 4_000
#: Each template is set among this many ordinary paragraphs.
SETTINGS = 40
#: The share of a template's word pairs that confirms a prediction.
CONFIRMED = 0.6
#: The words of a wrapped notice follow its first line within this many times the template's length.
STRETCH = 2
LEARNER = Ftrl(alpha=1.0, l1=1.0, epochs=3)


def word_pairs(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    table = byte_table(ASCII_NON_WORD)
    for _, data, offsets in text_blocks(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets, table), 2)
        yield from (np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))


def template_share(pairs: np.ndarray, templates: list[np.ndarray]) -> float:
    """The largest share of a template's word pairs among ``pairs``."""
    return max(np.isin(template, pairs).mean() for template in templates)


def confirmed_lines(pairs: np.ndarray, words: np.ndarray, lines: np.ndarray, ends: np.ndarray,
                    template: np.ndarray) -> Iterator[tuple[float, int, int, int]]:
    """Share and number of the template's pairs, first and last line, for every line from which on enough is found.

    Each of ``pairs`` is in the template; ``words`` has their places in ascending order, ``lines`` and
    ``ends`` the lines of their first and second word.
    """
    begins = np.flatnonzero(np.diff(lines, prepend=-1))
    for a, b in zip(begins, [*begins[1:], len(lines)]):
        reach = np.searchsorted(words, words[b - 1] + STRETCH * (len(template) + 1), "right")
        _, firsts = np.unique(pairs[a:reach], return_index=True)
        if len(firsts) >= CONFIRMED * len(template):
            yield len(firsts) / len(template), len(firsts), int(lines[a]), int(ends[a + firsts].max())


def separate(found: list[tuple[float, int, int, int]]) -> list[tuple[float, int, int, int]]:
    """One entry per notice of a family: of those that share lines the best, then the one with most pairs in fewest lines."""
    alone = {first for _, _, first, last in found if first == last}
    out, taken = [], set()
    for share, count, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[3] - x[2], x[2])):
        lines = set(range(first, last + 1))
        if not lines & taken and len(lines & alone) < 2:
            out.append((share, count, first, last))
            taken |= lines
    return out


def template_matches(texts: pa.Array, families: list[list[np.ndarray]]) -> Iterator[tuple[int, int, int, float, bytes]]:
    """Row, first line, family, share of the template and text of all lines that hold enough of a template."""
    table = byte_table(ASCII_NON_WORD)
    known = np.unique(np.concatenate([template for templates in families for template in templates]))
    for first_row, data, offsets in text_blocks(texts):
        _, starts, bounds = word_starts(data, offsets, table)
        if not len(starts):
            continue
        breaks = np.flatnonzero(data == ord("\n"))
        line = np.searchsorted(breaks, starts)
        # A paragraph ends with its text or at a line without words.
        new = np.diff(line, prepend=-2) > 1
        new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        begins = np.flatnonzero(new)
        pairs, pair_bounds = shingle_hashes(word_hashes(data, offsets, table)[0], np.append(begins, len(starts)), 2)
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs)
        pairs, paragraphs = pairs[hits], np.searchsorted(pair_bounds, hits, "right") - 1
        words = hits - pair_bounds[paragraphs] + begins[paragraphs]
        for family, templates in enumerate(families):
            found: dict[int, list[tuple[float, int, int, int]]] = {}
            for template in templates:
                own = np.flatnonzero(np.isin(pairs, template))
                edges = np.flatnonzero(np.diff(paragraphs[own], prepend=-1, append=-1)) if len(own) else []
                for a, b in zip(edges[:-1], edges[1:]):
                    if b - a >= CONFIRMED * len(template):
                        at = own[a:b]
                        found.setdefault(int(paragraphs[at[0]]), []).extend(confirmed_lines(
                            pairs[at], words[at], line[words[at]], line[words[at] + 1], template))
            for paragraph, matches in found.items():
                row = int(np.searchsorted(bounds, begins[paragraph], "right")) - 1
                above = int(np.searchsorted(breaks, offsets[row]))
                for share, _, first, last in separate(matches):
                    start = offsets[row] if first == above else breaks[first - 1] + 1
                    end = min(offsets[row + 1], breaks[last]) if last < len(breaks) else offsets[row + 1]
                    yield first_row + row, first - above, family, share, data[start:end].tobytes()


@dataclass(frozen=True)
class LicenceModel:
    """Weights per feature (ascending) and family, intercepts, and the calibration of the unknown class."""

    families: list[str]
    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    unknown: float
    temperature: float

    def margins(self, rows: Iterator[np.ndarray]) -> np.ndarray:
        place = np.full(1 << FEATURE_BITS, len(self.features), np.int32)
        place[self.features] = np.arange(len(self.features))
        weights = np.vstack([self.weights, np.zeros((1, len(self.families)), np.float32)])
        return np.array([weights[place[row]].sum(axis=0) for row in rows]).reshape(-1, len(self.families)) + self.intercepts

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Per family, and last for the unknown class."""
        scores = np.hstack([margins, np.full((len(margins), 1), self.unknown)]) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train_licences(ordinary: list[str], seed: int = 1) -> LicenceModel:
    """Fit the families' models; ``ordinary`` has paragraphs of the kind that surround notices."""
    families, random = sorted(TEMPLATES), np.random.default_rng(seed)
    pairs = {family: list(word_pairs(pa.array(TEMPLATES[family]))) for family in families}
    plain = [text for text, found in zip(ordinary, word_pairs(pa.array(ordinary, pa.string())))
             if max(template_share(found, pairs[family]) for family in families) < CONFIRMED / 2]
    texts, labels = list(plain), [len(families)] * len(plain)
    for number, family in enumerate(families):
        for template, _ in product(TEMPLATES[family], range(SETTINGS)):
            words = template.split()
            cut = words[:max(3, int(len(words) * random.uniform(0.7, 1.3)))]
            around = random.choice(plain).split() if plain and random.random() < 0.5 else []
            texts.append(" ".join([*cut, *around[:30]]))
            labels.append(number)
    order = random.permutation(len(texts))
    rows = list(document_features(pa.array([texts[i] for i in order])))
    labels = np.array(labels)[order]
    held = len(rows) // 4
    models = [LEARNER.fit(rows[held:], (labels[held:] == number).astype(float)) for number in range(len(families))]
    features = np.unique(np.concatenate([model.features for model in models]))
    weights = np.zeros((len(features), len(families)), np.float32)
    for number, model in enumerate(models):
        weights[np.searchsorted(features, model.features), number] = model.weights
    intercepts = np.array([model.intercept for model in models])

    def with_calibration(unknown: float, temperature: float) -> LicenceModel:
        return LicenceModel(families, features, weights, intercepts, unknown, temperature)

    margins = with_calibration(0.0, 1.0).margins(iter(rows[:held]))

    def loss(model: LicenceModel) -> float:
        return -np.log(model.probabilities(margins)[np.arange(held), labels[:held]] + 1e-12).sum()

    return min((with_calibration(unknown, temperature) for unknown in np.arange(-4, 4.5, 0.5)
                for temperature in (0.25, 0.5, 1.0, 2.0, 4.0)), key=loss)


def licence_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, paragraph, family, probability, similarity``: every notice, with the number of its first line from 0."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    share = BACKGROUND_DOCUMENTS / max(1, docs.count())
    lines = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select(
        F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    ordinary = lines.orderBy(F.xxhash64("line"), "line").limit(BACKGROUND_PARAGRAPHS)
    shared = docs.sparkSession.sparkContext.broadcast(train_licences([row[0] for row in ordinary.collect()]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        templates = [list(word_pairs(pa.array(TEMPLATES[family]))) for family in model.families]
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                matches = list(template_matches(part["text"], templates))
                if not matches:
                    continue
                rows, lines, families, shares, texts = zip(*matches)
                chances = model.probabilities(model.margins(document_features(pa.array(texts, pa.binary()))))
                kept = pa.array(chances.argmax(axis=1) == np.array(families))
                yield pa.record_batch([part["id"].take(pa.array(rows)), pa.array(lines, pa.int32()),
                                       pa.array([model.families[i] for i in families], pa.string()),
                                       pa.array(chances[np.arange(len(rows)), families], pa.float64()),
                                       pa.array(shares, pa.float64())],
                                      ["id", "paragraph", "family", "probability", "similarity"]).filter(kept)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"id {kind}, paragraph int, family string, probability double, similarity double"
                           ).withColumnRenamed("id", key)
