"""Corpus operators against brute force, the tokenizers library and held-out labels, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm import (bpe_codec, fingerprints, jaccard_join, jobs, licenses, neighbours, packing, run_length_dedup,
                         substring_dedup, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, text_key string, path string"


def words(seed: int, count: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice("abcdeé") for _ in range(source.randint(1, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, periodic text, odd bytes, nulls, repeated ids and rows."""
    base, passage = words(1, 300), " ".join(words(2, 60))
    texts = [" ".join(base), " ".join(base), " ".join(base[:150] + ["new"] + base[151:]), " ".join(words(3, 200)),
             " ".join(words(4, 50)) + " " + passage + " end", passage, "x\n" + passage + "\n" + passage, "la " * 120, "", None, " \t\n",
             "Ünï code \U0001f600 Σ <|endoftext|> it's 12.5", "a" * 5000, "one two three"]
    out = [(i * 3, t, None if i % 2 else "en", "x", "y") for i, t in enumerate(texts)]
    return [*out, out[0], (None, texts[3], None, None, None), (6, "another text with the same id", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(frame) -> collections.Counter:
    return collections.Counter(tuple(r) for r in frame.collect())


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_tokens_equal_the_library(documents, rows):
    path = jobs.word_vocabulary_path()
    library = Tokenizer.from_file(path)
    digests, counts = collections.Counter(), collections.Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests[doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha(decoded.encode())] += 1
        counts[doc_id, len((text or "").encode()), len(ids), len(ids) > 2048] += 1
    assert counted(bpe_codec.token_digests(documents, path)) == digests
    assert counted(token_counts.token_budget(documents, path)) == counts


def test_repeated_passages(documents, rows):
    size, texts = 35, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    seen = collections.Counter(tuple(w[i:i + size]) for w in texts for i in range(len(w) - size + 1))
    want = collections.Counter()
    for (doc_id, *_), w in zip(rows, texts):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        want[doc_id, len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone).encode())] += 1
    assert counted(substring_dedup.remove_repeated_passages(documents).drop("kept_text")) == want


@pytest.mark.parametrize("crowd", [1, 100])
def test_earlier_strings(spark, rows, crowd, monkeypatch):
    monkeypatch.setattr(run_length_dedup, "CROWD", crowd)
    own = [(i, t) for i, (_, t, *_) in enumerate(rows)]
    seen, want = set(), collections.Counter()
    for doc_id, text in own:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(x for x, g in zip(data, gone) if not g))] += 1
    assert counted(run_length_dedup.remove_earlier_strings(spark.createDataFrame(own, "doc_id long, text string"))) == want


def test_similarity_classes(documents, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else None
    sets = [shingles(t) for _, t, *_ in rows]
    n = len(rows)
    linked = [[i != j and (sets[i] is None and sets[j] is None or bool(sets[i] and sets[j])
                           and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for j in range(n)] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in range(n) if linked[i][j])]) for i in range(n)]
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = collections.Counter((rows[i][0], least[root[i]], sum(linked[i])) for i in range(n))
    assert counted(jaccard_join.similarity_classes(documents)) == want
    kept = jaccard_join.one_per_class(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root))


def test_fingerprints_follow_the_next_document(spark, rows):
    own = [(i, t) for i, (_, t, *_) in enumerate(rows)]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(own, "doc_id long, text string")).collect()}
    for i, text in own:
        text, after = text or "", own[(i + 1) % len(own)][1] or ""
        half = len(text) // 2
        assert found[i].edited_sha256 == sha((text[:len(text) - half] + after[:half]).encode())
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1


def test_toxicity_learns_labelled_words(spark):
    # Made-up texts; "vile" and "awful" stand for abusive words.
    texts = [(i, " ".join(words(i, 60) + (["vile", "awful"] if i % 4 == 0 else []))) for i in range(400)]
    documents = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(documents, toxicity.train_toxicity(documents, labels)).where("doc_id >= 300").collect()
    right = [(r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 400]
    assert np.mean(right) > 0.95 and all(0 <= r.toxicity < 0.3 for r in scored if r.doc_id >= 400)


def test_neighbours_recall(spark):
    random_numbers = np.random.default_rng(5)
    vectors = random_numbers.standard_normal((1500, 16))
    vectors[100:400] = vectors[100]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert len(found) == 75 and hits / (75 * 20) >= 0.9


def test_one_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(6).standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[700] *= 1e6
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 1")).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(1, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (75 * 20) >= 0.9


def test_neighbour_search_holds_one_block_at_a_time():
    random_numbers = np.random.default_rng(8)

    def batches():
        for block in range(40):
            for turn, asks in enumerate((False, False, True, True, True)):
                vectors = pa.FixedSizeListArray.from_arrays(random_numbers.standard_normal(64 * 2000), 64).cast(pa.list_(pa.float64()))
                leaves = pa.FixedSizeListArray.from_arrays(np.full(2000, block), 1).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([np.full(2000, block), pa.array([asks] * 2000), np.arange(2000) + 2000 * turn, vectors, leaves],
                                                 ["block", "asks", "id", "v", "leaf"])

    tracemalloc.start()
    found = sum(len(batch) for batch in neighbours.rank_blocks(batches(), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The 400,000 vectors take 200 MB.
    assert found == 40 * 3 * 2000 * 5 and peak < 80e6


def test_packing_places_every_token_once(spark):
    sizes = [None, 0, 1, 20_000, 8192, *[random.Random(i).randint(1, 3000) for i in range(500)]]
    packed = packing.pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")).toPandas()
    assert packed.groupby("doc_id")["n_tokens"].sum().tolist() == [s or 0 for s in sizes]
    placed = packed.dropna().sort_values(["sequence_id", "position"])
    per_sequence = placed.groupby("sequence_id")
    assert (placed["position"] == per_sequence["n_tokens"].cumsum() - placed["n_tokens"]).all()
    total, capacity = per_sequence["n_tokens"].sum(), per_sequence["capacity"].first()
    assert (total <= capacity).all() and total.sum() / capacity.sum() > 0.97


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/y.py", None), ("a/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("q/w.py", "a licence of our own making"),
             (None, "text")]
    found = {r.path: (r.licence, r.source) for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "own"), "a/b/x.py": ("MIT", "a"), "a/b/c/LICENSE": ("CC-BY-NC-4.0", "own"),
                     "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c"), "a/z.py": ("Apache-2.0", "own"), "q/w.py": (None, None), None: (None, None)}


def test_licences_in_wrapped_long_and_whole_texts(spark):
    prose = " ".join(words(8, 200))
    header = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as"
              " published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version. */\ncode")
    files = {f"{k}/LICENSE": (k, f"Copyright (c) 2020 Somebody\n\n{t}") for k, t in licenses.TEXTS.items()}
    files |= {f"{k}/one_line": (k, " ".join(t.split())) for k, t in licenses.TEXTS.items()}
    files |= {"h2.c": ("GPL-2.0", header.format(2)), "h3.c": ("GPL-3.0", header.format(3)),
              "inside.txt": ("Apache-2.0", f"{prose} Licensed under the Apache License, Version 2.0 {prose}"),
              "wrapped.txt": ("MPL-2.0", f"{prose}\nThis Source Code Form is subject to the terms\nof the Mozilla Public License, v. 2.0\n{prose}"),
              "free.py": ("Unlicense", f"# This is free and unencumbered software released into the public\n# domain\n{prose}"),
              "prose.txt": (None, f"{prose} permission {prose}")}
    frame = spark.createDataFrame([(p, t) for p, (_, t) in files.items()], "path string, text string")
    assert {r.path: r.licence for r in licenses.scan_licences(frame).collect()} == {p: k for p, (k, _) in files.items()}


def test_empty_tables(empty, spark):
    path = jobs.word_vocabulary_path()
    none = spark.createDataFrame([], "doc_id long, toxic int")
    results = [bpe_codec.token_digests(empty, path), token_counts.token_budget(empty, path), substring_dedup.remove_repeated_passages(empty),
               run_length_dedup.remove_earlier_strings(empty), run_length_dedup.without_earlier_strings(empty),
               jaccard_join.similarity_classes(empty), fingerprints.compare_with_edits(empty), licenses.scan_licences(empty),
               toxicity.with_toxicity(empty, toxicity.train_toxicity(empty, none)),
               packing.pack_documents(empty.withColumn("n_tokens", F.lit(1)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_on_small_tables(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.where("sequence_id IS NOT NULL").count() > 0
