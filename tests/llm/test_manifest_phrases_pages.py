"""Dataset manifests, phrase mining and page extraction against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import collocations, count_transducer, jobs, main_text, manifest

DOCUMENTS = "doc_id long, text string, lang string, source string, row string, tree long, digest string, place string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


# ------------------------------------------------------------------ manifest

def tree_paths(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], int]]]]:
    """The root, and for each leaf the runs on its way with its place in each."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place // 16 * 16
            paths[leaf].append((nodes[first: first + 16], place - first))
        at = [place // 16 for place in at]
        nodes = [h(*nodes[i: i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def proofs(rows: list[tuple]) -> collections.Counter:
    """Of (group, key, digest, claimed): (key, leaf, subroot, root, proof, folded root, verified)."""
    groups = collections.defaultdict(list)
    for group, *row in rows:
        groups[group].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = [tree_paths([leaf for _, leaf, _ in groups[name]]) for name in names]
    root, tops = tree_paths([subroot for subroot, _ in trees])
    out = collections.Counter()
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (key, leaf, claimed), path in zip(groups[name], paths):
            folded = claimed or leaf
            for run, at in path + top:
                folded = h(*run[:at], folded, *run[at + 1:])
            proof = h(*[node for run, at in path + top for i, node in enumerate(run) if i != at])
            out[key, leaf, subroot, root, proof, folded, folded == root] += 1
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 3, "": 1}, {"big": 700, **{f"s{i:02}é": i % 4 + 1 for i in range(40)}}])
def test_every_row_is_proved(spark, sizes):
    rows = [(g, i * 7 % 1009 if i % 9 else None, h(str(g), str(i)), h("changed") if i % 5 == 0 else None) for g, n in sizes.items() for i in range(n)]
    rows.append(rows[0])
    frame = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "grp string, id long, own string, claimed string, row string, tree long, place string").repartition(5)
    built = manifest.build_manifest(frame, jobs.shared_folder(spark), "grp", ["id"], "own")
    proved = manifest.prove_rows(built, "claimed")
    assert {"row", "tree", "place"} <= set(proved.columns)
    results = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert collections.Counter(tuple(r) for r in proved.select(results).collect()) == proofs(rows)
    # A few rows alone get the same proofs, from more fetched nodes.
    some = manifest.prove_rows(built._replace(rows=built.rows.where("place % 13 = 3")), "claimed").select(results).collect()
    assert {tuple(r) for r in some} <= set(proofs(rows))


def test_missing_nodes_are_the_fewest():
    assert list(manifest.missing_nodes(range(16), 16)) == []
    assert list(manifest.missing_nodes([1], 3)) == [(0, 0), (0, 2)]
    assert sorted(manifest.missing_nodes([0, 17], 40)) == sorted([(0, i) for i in range(32) if i not in (0, 17)] + [(1, 2)])


def test_manifest_of_nothing_and_field_lengths(spark):
    empty = spark.createDataFrame([], "grp string, id long, own string")
    assert manifest.prove_rows(manifest.build_manifest(empty, jobs.shared_folder(spark), "grp", ["id"], "own")).count() == 0
    row = spark.createDataFrame([(12, "é:", None)], "a long, b string, c string")
    assert row.select(manifest.row_digest(["a", "b", "c"])).first()[0] == h("2:12", "3:é:", "-")


# ------------------------------------------------------------------- phrases

def phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, total, out = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i: i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        inside = {g[i: i + k] for g, a in found.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if f[g[i: i + k]] <= a}
        ranked = []
        for g, a in found.items():
            if g not in inside:
                score, cut = min((1000 * a * total[lang] // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                ranked.append((-score, -a, " ".join(g).encode(), f[g[:cut]], f[g[cut:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return out


def test_phrases(spark, monkeypatch):
    source = random.Random(5)
    vocabulary = ["New", "york", "the", "of", "é", "ÉT", "a", "it's", " x", "big-apple"]
    texts = ["".join(source.choice(vocabulary) + source.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(source.randint(0, 120))) for _ in range(80)]
    rows = [(t, source.choice(["en", "fr", None, "und"])) for t in texts]
    rows += [("la " * 3000, "en"), ("one two three four five six seven", "en")] + [("same words here again", "de")] * 9 + [("", "en"), (None, "es"), (" ", None), (".", "en")]
    documents = spark.createDataFrame([(i, t, lang, None, "r", 1, "d", "p") for i, (t, lang) in enumerate(rows)], DOCUMENTS).repartition(3)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 700)
    for top in (2000, 5):
        got = collocations.mine_phrases(documents, jobs.shared_folder(spark), min_count=6, top=top)
        assert {tuple(r) for r in got.collect()} == phrases(rows, 6, top)
    assert collocations.mine_phrases(documents.limit(0), jobs.shared_folder(spark)).count() == 0


def test_count_transducers_add_up():
    source = np.random.default_rng(3)
    parts = []
    for _ in range(4):
        grams = source.integers(1, 5, (200, 4)).astype(np.uint64)
        grams[np.arange(4) >= source.integers(1, 5, 200)[:, None]] = 0
        parts.append((grams, source.integers(1, 9, 200)))
    whole = count_transducer.union([count_transducer.from_bytes(count_transducer.to_bytes(count_transducer.build(*p))) for p in parts], 4)
    want = collections.Counter()
    for grams, counts in parts:
        for gram, n in zip(grams.tolist(), counts.tolist()):
            size = 4 - gram.count(0)
            want.update({tuple(gram[:k]): n for k in range(1, size + 1)})
    grams, counts, sizes = count_transducer.sequences(whole)
    assert {tuple(g[:s]): n for g, n, s in zip(grams.tolist(), counts.tolist(), sizes.tolist())} == want
    asked = np.array([[1, 2, 0, 0], [4, 4, 4, 4], [9, 1, 0, 0], [1, 9, 0, 0]], np.uint64)
    assert count_transducer.compose(asked, whole).tolist() == [want[1, 2], want[4, 4, 4, 4], 0, 0]


# --------------------------------------------------------------------- pages

#: A made-up page with every part that is not the article.
PAGE = """<!doctype html><html><head><title>T</title><style>p>a{}</style></head><body class="has-sidebar single-post">
<header><a href=/>Site</a><p>The slogan of this site stands here</p></header><nav><ul><li><a href="/a">A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work better for all of you <button>OK</button></div>
<main><article class="post"><header><h1>Ti&amp;tle &lt;1&gt;</h1></header><p>First <em>par</em>agraph\n with <a href="x">a link</a>.<br>Next line<p>Yes.
<div class="share"><a href=#>Tweet</a></div><aside>Related</aside><ul><li>item&nbsp; one<li>item two</ul><!-- <p>no</p> --></article>
<section id="comments"><h2>Comments</h2><article><p>I think that this is a very good article and I agree with all of it.</p></article></section></main>
<form action=/s>Search this site for <input></form><footer>&copy; 2020</footer><script>document.write("<p>x</p>")</script>"""
TEXT = "Ti&tle <1>\nFirst paragraph with a link. Next line\nYes.\nitem one\nitem two"


def plain_page(paragraphs: list[str]) -> str:
    """A made-up page without any names for its parts."""
    menu = "".join(f"<div><a href={i}>Part {i}</a></div>" for i in range(4))
    return menu + "".join(f"<div>{p}</div>" for p in paragraphs) + "<div><a href=x>Imprint</a></div><div>Copyright by us</div>"


def test_main_text(spark):
    long = "word " * 40
    paragraphs = ["A headline of five words", long.strip(), "Short one.", (long * 2).strip()]
    huge = "<article>" + f"<p>{long}</p>" * 20_000 + "</article>"
    want = {1: TEXT, 2: "\n".join(paragraphs), 3: "", 4: "", 5: "\n".join([long.strip()] * 20_000), 6: "", 7: "cut off"}
    pages = [(1, PAGE), (2, plain_page(paragraphs)), (3, None), (4, ""), (5, huge), (6, "<nav>" * 5000 + "menu"), (7, "<article><p>cut off</p><p cla")]
    frame = spark.createDataFrame([(i, html, "old", "b") for i, html in pages + pages[:1]], "page_id long, html string, main_text string, block string")
    got = main_text.with_main_text(frame)
    assert got.columns == ["page_id", "html", "block", "main_text"] and got.count() == len(pages) + 1
    assert {r.page_id: r.main_text for r in got.select("page_id", "main_text").collect()} == want
    assert main_text.with_main_text(frame.limit(0)).count() == 0


def test_tree_learns_its_table_and_holds_on_other_pages():
    tree = main_text.default_tree()
    assert 3 <= len(tree.feature) < 60
    source, right, total = random.Random(1), 0, 0
    for _ in range(100):
        paragraphs = [" ".join(["word"] * source.randint(18, 90)) for _ in range(source.randint(3, 9))]
        got = main_text.page_texts(tree, [plain_page(paragraphs)])[0].split("\n")
        right += len(set(got) & set(paragraphs))
        total += len(set(got) | set(paragraphs))
    assert right / total > 0.95


def test_pages_of_the_table_set(spark, sf001):
    pages = jobs.page_main_texts(spark, sf001)
    assert pages.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert pages.where(F.col("text").contains("track(") | F.col("text").contains("©")).isEmpty()
