"""Token counts, Merkle manifests and conversation repair against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import line_dedup, manifest, quality, token_counts, turn_repair, url_filter
from courtline.llm.corpus import distinct_sample
from courtline.llm.positions import with_positions

DOCS = "doc_id long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- token counts

def test_token_counts_equal_both_libraries_and_only_misses_are_encoded(spark, tmp_path, monkeypatch):
    texts = ["", " ", "a  b\n", "▁a ▁", "<s>x</s>", "日本語 😀", "\x00", "word " * 9000, None, "a  b\n", "a▁▁b\n"]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_tokens", F.lit("mine"))
    for name in ("piece_bpe_32k.model", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        rows = token_counts.count_tokens(df, path, str(tmp_path)).orderBy("doc_id").collect()
        count = token_counts.token_counter(path)
        assert [r["n_tokens_"] for r in rows] == [count([t or ""])[0] for t in texts]
        assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]
        assert {r["n_tokens"] for r in rows} == {"mine"}
        folder = f"{tmp_path}/tokenizer={token_counts.tokenizer_version(path)}"
        before = spark.read.parquet(folder).count()
        assert before == (8 if name.endswith("model") else 9)  # a space and its mark are one text to sentencepiece
        for limit, extra in ((50_000, "new"), (0, "newer")):
            monkeypatch.setattr(token_counts, "SENT_DIGESTS", limit)
            more = df.unionByName(spark.createDataFrame([(99, extra)] * 3, DOCS).withColumn("n_tokens", F.lit("")))
            assert token_counts.count_tokens(more, path, str(tmp_path)).where("n_tokens_ is null").isEmpty()
        assert spark.read.parquet(folder).count() == before + 2
    assert token_counts.count_tokens(df.limit(0), path, str(tmp_path)).isEmpty()


# ---------------------------------------------------------------- manifest

def tree(nodes: list[str]) -> tuple[str, list[list[tuple[bool, str]]]]:
    """Root and proofs of a list of leaves, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places, strict=True):
            path.append((bool(i & 1), nodes[i ^ 1] if i ^ 1 < len(nodes) else ""))
        places = [i >> 1 for i in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("stride", [2, 10])
def test_manifest_equals_brute_force(spark, tmp_path, stride):
    sizes = {None: 1, "b": 37, "a": 16, "ß": 5}
    rows = [(i * 3, lang, "t" * (i % 4) or None) for lang, n in sizes.items() for i in range(n)] + [(3, "a", "ttt")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, lang string, text string")
    folder = str(tmp_path / "m")
    manifest.write_manifest(df, folder, ["id", "text"], key="id", group="lang", stride=stride)

    leaves = {lang: sorted((i, digest(f"{len(str(i))}:{i}", f"{len(t)}:{t}" if t else "-"))
                           for i, of, t in rows if of == lang) for lang in (None, "a", "b", "ß")}
    groups = {lang: tree([leaf for _, leaf in nodes]) for lang, nodes in leaves.items()}
    root, above = tree([subroot for subroot, _ in groups.values()])
    want = sorted((key, leaf, subroot, root, path + top)
                  for (lang, nodes), (subroot, paths), top in zip(leaves.items(), groups.values(), above, strict=True)
                  for (key, leaf), path in zip(nodes, paths, strict=True))
    got = sorted((r.key, r.leaf, r.subroot, r.root, list(zip(r.on_left, r.siblings, strict=True)))
                 for r in manifest.proofs(spark, folder).collect())
    assert got == want

    later = df.where("id != 6").withColumn("text", F.when(F.col("id") == 9, "new").otherwise(F.col("text")))
    found = manifest.verify(folder, later, ["id", "text"], key="id").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.verified == (r.key not in (6, 9)) and (r.folded_root is None) == (r.key == 6)


def test_manifest_of_an_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "id long, lang string")
    manifest.write_manifest(df, str(tmp_path / "m"), ["id"], key="id", group="lang")
    assert manifest.proofs(spark, str(tmp_path / "m")).isEmpty()


def test_positions_of_copies_and_nulls(spark):
    rows = [("x", i % 3 or None) for i in range(50)] + [("y", 1)]
    got = with_positions(spark.createDataFrame(rows, "g string, v int").repartition(7), "g", ["v"]).collect()
    assert sorted(r.position for r in got if r.g == "x") == list(range(50))
    assert [r.v for r in sorted(got, key=lambda r: r.position) if r.g == "x"] == sorted(
        (v for g, v in rows if g == "x"), key=lambda v: v or 0)
    assert {(r.g, r.size) for r in got} == {("x", 50), ("y", 1)}


# ---------------------------------------------------------------- conversations

def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and result by search over all edits in the order of (cost, audit)."""
    faults, seen = [], set()
    for turn in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", turn[1])
        faults.append("blank" if not visible else "duplicate" if turn in seen
                      else "" if visible[-1] in ".!?" else "truncated")
        seen.add(turn)
    follow, names = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, result = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, list(result)
        changes = [name for name in follow[state] if name in names]
        for new in changes:
            heapq.heappush(heap, (cost + 3, audit + "I", at, new, (*result, (names[new], ""))))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, result))
        role, text = turns[at]
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 * (faults[at] == "truncated")
            if role and role[0] in follow[state]:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*result, (role, text))))
            for new in changes:
                heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, new, (*result, (names[new], text))))


@pytest.mark.parametrize("chunk", [3, 4096])
def test_repair_equals_search_over_all_edits(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)
    rng = random.Random(5)
    # Made-up turns with every kind of fault; turn numbers leave gaps and start anywhere.
    talks = {i: [(rng.choice(["user", "assistant", "assistant", "user", "system", "tool", ""]),
                  rng.choice(["Yes.", "No!", "Why?", "cut", " \t", "", "é. \n"])) for _ in range(rng.choice([1, 4, 9, 14]))]
             for i in range(60)}
    rows = [(i, 2 * n + 5, role or None, text or None) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in (*talks, 777, 777)], "id long")
    found = {r.conv_id: r for r in turn_repair.repair_report(df, conversations=ids).collect()}
    assert found.keys() == talks.keys() | {777}
    results = {}
    for r in turn_repair.repaired_turns(df).orderBy("conv_id", "place").collect():
        results.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, turns in talks.items():
        faults, cost, audit, result = cheapest(turns)
        r = found[i]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit) == (faults, cost, audit), turns
        assert r.repaired_sha256 == digest("\n".join(f"{role}:{text}" for role, text in result))
        assert results.get(i, []) == result and r.gaps == len(turns) - 1
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert r.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
    assert tuple(found[777])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_repair_of_null_names_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, None, "user", "Hi."), (None, 1, "assistant", "Yes.")],
                               "conv_id long, turn long, role string, text string").withColumn("key", F.lit(1))
    row = turn_repair.repair_report(df).first()
    assert (row.conv_id, row.gaps, row.audit, row.cost) == (None, 0, "KK", 0)
    assert turn_repair.repair_report(df.limit(0)).isEmpty()


# ---------------------------------------------------------------- repeated rows

def test_training_samples_of_repeated_rows(spark):
    df = spark.range(3000).select(F.lit("One plain sentence.").alias("text"))
    assert distinct_sample(df, 5).count() == 1 and distinct_sample(df.limit(0), 5).isEmpty()
    assert distinct_sample(spark.range(100), 7).count() == 7
    assert quality.judge(df.limit(50)).select("poor").distinct().count() == 1
    urls = df.select(F.lit("http://bad.example/x").alias("url"), F.lit(1.0).alias("label"))
    assert url_filter.judge_urls(urls.select("url"), urls).groupBy("verdict").count().collect() == [("block", 3000)]


@pytest.mark.parametrize("line", ["eleven\twords\tthat\tonly\ttabs\tkeep\tapart\tin\tthis\tline {}", "這是一個沒有空格的句子用來測試{}"])
def test_repeated_lines_without_spaces_go(spark, line):
    text = "\n".join(line.format(i) for i in range(20))
    rows = line_dedup.drop_repeats(spark.createDataFrame([(1, text), (2, text)], DOCS)).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in rows] == [(text, 0), ("", 20)]


def test_pipeline_keeps_documents_with_a_column_of_its_own_name(spark):
    docs = spark.createDataFrame([(1, "", 7), (2, "Some text.", 0)], "doc_id long, text string, lines_removed int")
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.lines_removed, r.n_chars) for r in rows] == [(1, "", 7, 0), (2, "Some text.", 0, 10)]
