"""Corpus operators against brute-force versions and round trips, on small made-up rows."""

import hashlib
import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem

import corpus_pipeline
from postpulse.llm import bytebpe, licences, neighbours, packing, tokenfiles, tokens, warc
from postpulse.llm.fingerprints import fingerprints, likeness
from postpulse.llm.jaccard import Similarity, similar_documents
from postpulse.llm.repeats import remove_repeats, repeated_windows
from postpulse.llm.storage import Scratch
from postpulse.llm.toxicity import score_toxicity, train_toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vu") for b in ("ban", "der", "fis", "gol", "hum", "jat")]
ODD = [None, "", " ", "one", "one two", "\t\n", "x\x00y", "ÄÖ ß 日本語 😀", "a" * 3000, "same words same words " * 40]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def edited(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"new{seed}"
    return " ".join(words)


def documents(spark, texts):
    # ``id``, ``n`` and ``score`` clash with names that the operators use inside.
    rows = [(i, text, "x", None, 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, score double")


def corpus():
    base = [prose(i, 60 + 20 * i) for i in range(12)]
    near = [edited(base[i % 4], 100 + i) for i in range(30)]
    short = ["a b c d e f g h i j", "a b c d e f g h i j k", "b c d e f g h i j k", "a b c d e f g h i j"]
    return [*base, *near, *short, base[0], base[0], base[5] + " " + base[6], *ODD, *ODD]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents_match_brute_force(spark, size, percent):
    texts = corpus()

    def grams(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [grams(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = similar_documents(documents(spark, texts), Similarity(size, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_documents(documents(spark, texts).limit(0)).count() == 0


def test_removed_repeats_match_brute_force(spark):
    texts, seen, wanted = corpus(), set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        covered = {b for k, window in enumerate(windows) if window in seen for b in range(k, k + 50)}
        seen.update(windows)
        wanted[i] = (len(raw), bytes(b for k, b in enumerate(raw) if k not in covered))
    found = remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == wanted
    assert remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_a_passage_in_many_documents_meets_once_per_part(spark):
    passage, parts = prose(1, 60), 4
    docs = spark.range(400).selectExpr("id", f"'{passage}' AS text", f"int(id % {parts}) AS part")
    judged = repeated_windows(docs, 50, parts).selectExpr("sum(length(windows)) / 4").first()[0]
    assert 0 < judged <= parts * len(passage)


def test_rows_without_key_stay_whole_and_change_no_other(spark):
    texts = [prose(1, 40), prose(2, 40), prose(1, 40)]
    rows = [(None, prose(2, 40)), (None, None), *enumerate(texts), (None, prose(1, 40))]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in found) == sorted(
        (i is None, i or 0, len((text or "").encode()), "" if i == 2 else text or "") for i, text in rows)


def test_toxic_texts_are_told_apart(spark):
    # Made-up stand-ins for insults; a few of them mark a toxic text.
    insults = ["grobnik", "schmolz", "fiesling"]
    texts = [prose(i, 40) + (f" {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(600)]
    docs = documents(spark, [*texts, *ODD])
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id < 600 THEN int(doc_id % 4 = 0) END AS toxic").where("doc_id % 5 != 0")
    scored = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scored) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    untaught = train_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score < 1e-9 for r in score_toxicity(docs, untaught).collect())


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_tokens_packing_and_token_files_keep_every_id(spark):
    from tokenizers import Tokenizer

    path, texts = tokenizer_file("word_bpe_49k.json"), [*corpus(), "Don't stop, 's!  <|endoftext|> İstanbul ΣΑΣ. a b"]
    # Made up: a Bengali and a Hindi word, each with a letter that normalization splits in two, among other words.
    texts += ["\u09b9\u09df cat dog bird", "fish \u0938\u095c\u0915, horse cow"]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    wanted = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}
    found = tokens.token_ids(documents(spark, texts), path, 2)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found.collect()} == wanted

    packed = packing.pack(packing.cut_tokens(found, 256), 256, ["doc_id", "start"]).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert max(map(len, whole.values())) <= 256 and sum(map(len, whole.values())) == sum(map(len, wanted.values()))
    rebuilt = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.start)):
        rebuilt.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length])
    assert rebuilt == wanted
    assert packing.pack(packing.cut_tokens(found.limit(0), 256), 256, ["doc_id", "start"]).count() == 0

    scratch = Scratch(spark, "test")
    folder = f"{scratch.folder}/files"
    dictionary = tokenfiles.train_dictionary([np.array(ids, "<u4").tobytes() for ids in wanted.values()] * 20)
    ordered = found.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    files = scratch.save(tokenfiles.write_token_files(ordered, folder, dictionary), "list")
    rows = sorted(tokenfiles.read_token_files(files, folder).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == list(wanted.values())
    assert [r.start for r in rows] == [sum(len(wanted[j]) for j in range(i)) for i in range(len(wanted))]
    first = files.orderBy("first").first()
    system, root = FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/{first.file}") as file:
        assert tokenfiles.read_document(file, dictionary, 3).tolist() == wanted[3]
        with pytest.raises(ValueError):
            tokenfiles.read_document(file, b"another", 3)


def test_byte_bpe_agrees_with_tiktoken_and_round_trips(spark):
    import tiktoken

    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as source:
        ranks = source.read()
    known = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        token: rank for rank, token in enumerate(bytebpe.read_ranks(ranks))})
    texts = [*corpus(), "a   b \n\n c\t d  ", "  lead", "it's  we'll x 　y", "\r\n \r\n"]
    found = bytebpe.decode_bytes(bytebpe.encode_bytes(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in found} == {i: known.encode_ordinary(text or "") for i, text in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: text or "" for i, text in enumerate(texts)}


def test_archives_round_trip(spark):
    long = b"<p>page</p>" * 200
    payloads = [b"", None, b"short", b"short", long, long + b"!", long, b"\xff\x00" * 700, long]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}" if i else None, p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, payload binary")
    scratch = Scratch(spark, "test")
    folder = f"{scratch.folder}/archives"
    rows = warc.read_archives(scratch.save(warc.write_archives(pages, folder), "list"), folder).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in rows} == {
        i: ("revisit", 8) if i in (4, 6) else ("response", None) for i in range(len(payloads))}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in rows} == {
        i: (len(p or b""), hashlib.sha1(p or b"").hexdigest()) for i, p in enumerate(payloads)}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    random_state = np.random.default_rng(5)
    centres = random_state.normal(size=(20, 16))
    vectors = [(centres[i % 20] + random_state.normal(size=16) * 0.09 * (i % 4)).tolist() for i in range(150)]
    vectors += [vectors[3], [x * 1e200 for x in vectors[3]], [x * 1e-200 for x in vectors[4]]]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    units = neighbours.unit(np.array(vectors))
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([min(group[i], *group[row]) if row.any() else group[i] for i, row in enumerate(near)])
    table = spark.createDataFrame(list(enumerate([*vectors, *bad])), "vec_id long, embedding array<double>")
    wanted = {i: (int(near[i].sum()), int(group[i])) for i in range(len(vectors))}
    wanted |= {len(vectors) + i: (0, len(vectors) + i) for i in range(len(bad))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_vectors(table).collect()} == wanted
    assert neighbours.near_vectors(table.limit(0)).count() == 0


def test_fingerprints_estimate_likeness(spark):
    base = prose(1, 1000).split()
    texts = [" ".join(base), " ".join(base[:800] + prose(2, 200).split()), prose(3, 1000), None, "", " ".join(base)]
    marks = list(fingerprints(pa.array(texts)))
    assert marks[0] == marks[5] and marks[3] == marks[4]
    pairs = spark.createDataFrame([(marks[0], mark) for mark in marks], "a string, b string")
    near = [r[0] for r in pairs.select(likeness(pairs.a, pairs.b)).collect()]
    assert near[0] == near[5] == 1 and abs(near[1] - 796 / 1196) < 0.08 and near[2] < 0.05 and near[3] == 0


def test_licence_notices_are_found(spark):
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
               "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    texts = [f"{prose(i, 30)}\n{notices[i % 4]}\n{prose(i + 1, 9)}" if i < 8 else prose(i, 30) for i in range(200)]
    found = licences.licence_notices(documents(spark, [*texts, *ODD])).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {
        (i, 1, ["Apache", "MIT", "GPL", "CC"][i % 4]) for i in range(8)}


def test_reserved_rights_are_found(spark):
    notices = ["All rights reserved.", "Copyright (c) 2020 Example Ltd. All Rights Reserved.", "All rights are reserved.",
               "Alle Rechte vorbehalten.", "Todos los derechos reservados.", "Tous droits réservés.",
               "No part of this publication may be reproduced or transmitted in any form or by any means without the prior "
               "written permission of the publisher."]
    texts = [*(f"{prose(i, 30)}\n{notice}" for i, notice in enumerate(notices)), *(prose(i, 30) for i in range(200))]
    found = licences.licence_notices(documents(spark, texts)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, "Reserved") for i in range(len(notices))}


def test_wrapped_licence_notices_are_found_once_at_their_first_line(spark):
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
               "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
               "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
               "conditions:",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
               "the following conditions are met:",
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
               "option) any later version."}
    texts, wanted = [prose(i, 30) for i in range(200)], set()
    for family, notice in notices.items():
        for width in (30, 72, 78, 1000):
            for mark in ("", " * ", "# "):
                wanted.add((len(texts), 2, family))
                lines = [prose(len(texts), 9), "", *textwrap.wrap(notice, width), "", prose(1, 9)]
                texts.append("\n".join(mark + line for line in lines))
    found = licences.licence_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == sorted(wanted)


def test_pipeline_keeps_documents_without_id(spark):
    texts = [prose(i, 60) for i in range(6)]
    # Made up: two documents without an id, one of them a copy of another document.
    rows = [*enumerate([*texts, texts[2]]), (None, prose(9, 60)), (None, texts[1])]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([*texts, prose(9, 60), texts[1]])
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted(r.text for r in cut.collect()) == sorted([*texts, prose(9, 60), texts[1]])
    assert corpus_pipeline.pack_sequences(spark, cut, "").where("doc_id IS NULL").count() == 2
