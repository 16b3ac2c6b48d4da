"""Search, sharding, URL rules, line and near-duplicate removal, on rows that the tests build."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from courtline.llm import exact_search, line_dedup, near_dedup, sharding, url_filter

DOCS = "doc_id long, text string"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = [(i, rng.normal(size=6).astype("f4").tolist()) for i in range(300)]
    data += [(300, data[0][1]), (301, None), (302, [float("nan")] * 6), (303, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    df = exact_search.usable(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in exact_search.top_k(
        df.where("vec_id % 50 = 0"), df, pivots=4, query_block=3, row_block=70).collect())
    whole = {i: np.floor(256 * np.array(v, "f4").astype("f8")) for i, v in data[:301]}
    expected = []
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == expected
    assert exact_search.top_k(df, df.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 6)
    assert moved < 0.25 * 1009
    df = spark.createDataFrame([(None, "a"), (1, "b"), (1, "c")], "doc_id long, shard string")
    rows = sharding.place(df, ["doc_id"], names, 1009).collect()
    assert len(rows) == 3 and len({r["shard_"] for r in rows if r["doc_id"] == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/"),
    ("https://x.com/de/", "x.com", "/de/", "com/de/"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("https://x.org", "x.org", "", None),
    ("http://h?u=http://x.org/a", "h", "", None),
    ("no scheme", "", "", None),
    (None, "", "", None),
])
def test_url_parts_and_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string")
    h, p = url_filter.split_url(df["url"])
    row = df.select(h.alias("h"), p.alias("p"), url_filter.matching_rule(h, p).alias("m")).first()
    assert (row["h"], row["p"], row["m"] and row["m"]["rule"]) == (host, path, rule)


def test_trees_block_unwanted_suffixes(spark):
    rows = [(f"http://a{i % 9}.{'bad' if i % 4 == 0 else 'fine'}.net/p/{i}", float(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "url string, label double")
    new = spark.createDataFrame([("http://zz.bad.net/p/1", 1), ("http://zz.fine.net/p/1", 2), (None, 3)],
                                "url string, host int")
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(new, labelled).collect()}
    assert (got[1], got[2]) == ("block", "allow")
    assert {r["verdict"] for r in url_filter.judge_urls(new, labelled.limit(0)).collect()} == {"allow"}


def _line(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def test_later_copies_of_passages_go(spark):
    rng = random.Random(5)
    passage = [_line(rng, n) for n in (20, 25, 15)]
    short = _line(rng, 13)
    texts = {1: [short, *passage, "end one"], 2: ["start", *passage, "end two"], 3: [short, "own text"],
             4: passage + ["between"] + passage, 5: [_line(rng, 60), "x"]}
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()] + [(6, None), (7, "")], DOCS)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeats(df).collect()}
    assert got[1] == "\n".join(texts[1]) and got[3] == "\n".join(texts[3]) and got[5] == "\n".join(texts[5])
    assert got[2] == "start\nend two" and got[4] == "between" and got[6] == got[7] == ""
    assert line_dedup.drop_repeats(df.limit(0)).count() == 0


def test_signatures_estimate_the_exact_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        a = rng.integers(0, 2**63, rng.integers(5, 300)).astype(np.uint64)
        b = np.concatenate([a[len(a) // 6:], a[:len(a) // 3]])
        errors.append((near_dedup.signature(a, 1000) == near_dedup.signature(b, 1000)).mean()
                      - near_dedup.similarity(a, b))
    assert abs(np.mean(errors)) < 0.01 and np.max(np.abs(errors)) < 0.07


def test_similarity_of_sets_is_jaccard():
    a, b = np.arange(10, dtype=np.uint64), np.arange(5, 15, dtype=np.uint64)
    assert near_dedup.similarity(a, b) == pytest.approx(5 / 15)
    assert near_dedup.similarity(a, a[:0]) == 0


def test_near_copies_share_a_class(spark):
    rng = random.Random(8)
    base, other = _line(rng, 200).split(), _line(rng, 200)
    near = base[:100] + ["changed"] + base[101:]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (4, other), (4, other),
            (7, None), (8, ""), (None, "a few words")]
    df = spark.createDataFrame(rows, DOCS)
    classes = {(r["document"], r["class"]["document"]) for r in near_dedup.near_classes(df).collect()}
    assert classes == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 7), (8, 7), (None, None)}
    kept = near_dedup.without_near_copies(df)
    assert kept.columns == df.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {3: 1, 4: 1, 7: 1, None: 1}


def test_pairs_in_a_large_group_of_templated_texts_are_found(spark):
    # Made-up texts: pairs that are just above 0.8 alike, from a template that makes all texts about 0.73 alike.
    rng = random.Random(5)
    template, rows = _line(rng, 1000).split(), []
    for pair in range(100):
        shared = {at: f"p{pair}at{at}" for at in rng.sample(range(0, 1000, 5), 6)}
        for row in (2 * pair, 2 * pair + 1):
            changed = {at: f"r{row}at{at}" for at in rng.sample(range(0, 1000, 5), 10)} | shared
            rows.append((row, " ".join(changed.get(at, word) for at, word in enumerate(template))))
    shingler = near_dedup.Shingler()
    cut = [shingler.shingles(shingler.word_hashes(text)).astype("u4") for _, text in rows]
    alike = [(i, j) for i in range(len(cut)) for j in range(i) if near_dedup.similarity(cut[i], cut[j]) >= 0.8]
    assert len(alike) == 100 and all(i // 2 == j // 2 for i, j in alike)
    found = {r["document"]: r["class"]["document"] for r in near_dedup.near_classes(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(found[i] != found[j] for i, j in alike) == 0
    assert len(set(found.values())) == len(rows) - len(alike)


def test_missing_links_join_what_all_pairs_would_join():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**32, 60).astype(np.uint32)
    texts = [np.concatenate([rng.permutation(base)[:rng.integers(40, 56)], base[:rng.integers(1, 9)]])
             for _ in range(60)]
    classes = rng.integers(0, 40, 60)

    def joined(links):
        names = classes.copy()
        for i, j in links:
            names[names == names[j]] = names[i]
        return {frozenset(np.flatnonzero(names == name).tolist()) for name in names}

    every = [(i, j) for i in range(60) for j in range(i) if near_dedup.similarity(texts[i], texts[j]) >= 0.8]
    assert 1 < len(joined(every)) < len(joined([]))
    assert joined(near_dedup.missing_links(texts, classes)) == joined(every)


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102)]
    df = spark.createDataFrame([(bytes([a]), bytes([b])) for a, b in links], "a binary, b binary")
    roots = {r["node"][0]: r["root"][0] for r in near_dedup.components(df).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    item = _line(rng, 40)
    clean = {i: f"The {_line(rng, 80)}." for i in range(1, 30)}
    texts = clean | {50: clean[1], 51: f"{_line(rng, 30)} {item}", 52: "%%% ### &&& " * 40, 53: None}
    rows = [(i, t, "en", "s", 0) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS + ", lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(clean) <= kept and not kept & {50, 51, 52}
