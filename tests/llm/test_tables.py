"""Operators that compare or rearrange rows, against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voyagelens.llm import bpe, chat_format, embedding_dedup, jaccard_join, links, token_shards, url_filter


def groups(ids, linked):
    """Smallest reachable id and number of links for each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (root[i], sum(i in pair for pair in linked)) for i in ids}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = links.components(spark.createDataFrame(pairs, "a long, b long"), "test-components").collect()
    want = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
    assert {r["id"]: r["component"] for r in found} == want


@pytest.mark.parametrize("tile_rows", [7, 8192])
def test_near_embeddings_equal_brute_force(spark, tile_rows):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 8))
    vectors = np.concatenate([base, base + draw.normal(scale=0.12, size=base.shape), base[:5] * 3, base[:3]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [1.0] * 5]
    rows += [(500 + i, v, "x") for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [(i, j) for i in range(len(unit)) for j in range(i + 1, len(unit)) if unit[i] @ unit[j] >= 0.95]
    want = groups(range(len(unit)), linked) | {500 + i: (500 + i, 0) for i in range(len(odd))}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = embedding_dedup.near_duplicates(frame, "vec_id", "embedding", tile_rows=tile_rows).collect()
    assert {r["id"]: (r["component_id"], r["n_links"]) for r in found} == want
    assert embedding_dedup.near_duplicates(frame.limit(0), "vec_id", "embedding").count() == 0


def test_similar_texts_equal_brute_force(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", "  ", "one", "one", "one two"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([20, 60, 300]))
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append("\n".join(copy) if edits == 5 else " ".join(copy))
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None for w in ((t or "").split() for t in texts)]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and a and b and len(a & b) >= 0.8 * len(a | b)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "one", 0)], "doc_id long, text string, id int")
    found = jaccard_join.similar_texts(frame, "doc_id", "text").collect()
    assert {r["id"]: (r["class_id"], r["n_links"]) for r in found} == groups(range(len(texts)), linked) | {None: (None, 0)}
    assert jaccard_join.similar_texts(frame.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000])
def test_places_are_a_permutation(total):
    assert sorted(token_shards.places(np.arange(total), total, seed=3)) == list(range(total))


def test_records_of_unequally_frequent_ids_are_packed():
    # made-up ids, a few of them frequent, without repeated passages
    ids = np.minimum(np.random.default_rng(2).zipf(1.2, size=(50, 1024)), 50_000).astype("<u2")
    records = pd.Series([row.tobytes() for row in ids])
    packed = token_shards.pack(records)
    assert packed.map(len).sum() < 0.75 * records.map(len).sum()
    assert token_shards.unpack(packed, 2048).tolist() == records.tolist()
    assert token_shards.pack(records[:0]).empty


def test_shards_hold_the_token_ids_of_all_texts(spark, tmp_path, rank_file):
    texts = [None, "", "short", "ä漢🙂 " * 200, *[f"text {i}" for i in range(300)]]
    spark.createDataFrame([(t, "x") for t in texts], "text string, shard string").repartition(3).write.parquet(f"{tmp_path}/texts")
    frame = spark.read.parquet(f"{tmp_path}/texts")
    folder, total = token_shards.write_shards(frame, "text", rank_file, length=64, shard_records=10)
    records = {r["place"]: bytes(r["ids"]) for r in token_shards.read_records(spark, folder, rank_file, 64, 10).collect()}
    assert sorted(records) == list(range(total))
    kind, end = token_shards.id_type(rank_file), token_shards.end_of_text(rank_file)
    assert {len(r) for r in records.values()} == {64 * kind.itemsize}
    stream = np.frombuffer(b"".join(records[p] for p in token_shards.places(np.arange(total), total, seed=0)), dtype=kind)
    found = [part[part != end].tolist() for part in np.split(stream, np.flatnonzero(stream == end))]
    codec = bpe.Codec(rank_file)
    assert sorted(f for f in found if f) == sorted(codec.encode(t).tolist() for t in texts if t)


def test_every_participant_learns_their_own_words(spark):
    # made-up dialogue with three speakers
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hello"), (1, 2, "bob", None), (1, 3, "cy", "hi ann"), (1, 4, None, "?"),
            (1, 300, "ann", "bye"), (2, 0, "system", "alone"), (None, 0, "dan", "no key")]
    found = chat_format.perspectives(spark.createDataFrame(rows, "c long, turn int, part string, text string"), "c", "turn", "part", "text").collect()
    learned = {(r["conversation"], r["participant"], r["part"]): [r["rendered"][s["start"]:s["end"]] for s in r["spans"]] for r in found}
    assert learned[1, "ann", 0] == ["hello", "bye"] and learned[1, "bob", 0] == [""]
    ann = next(r for r in found if r["participant"] == "ann" and r["part"] == 0)
    assert ann["rendered"].startswith("<|system|>\nbe kind\n<|assistant|>\nhello\n<|user:bob|>\n\n<|user:cy|>\nhi ann\n")


def test_parts_are_bounded_whatever_the_turn_numbers(spark):
    # made-up messages: null, repeated, and distinct turns, and many equal rows
    rows = [(1, None, "ann", "same")] * 300 + [(1, 7, "bob", f"m{i:04}") for i in range(205)] + [(1, 1000 + i, "ann", f"t{i}") for i in range(90)]
    rows += [(None, i, "ann", str(i)) for i in range(25)]
    found = chat_format.perspectives(spark.createDataFrame(rows, "c long, turn int, who string, text string"), "c", "turn", "who", "text", part_turns=10).collect()
    ann = sorted((r["part"], [m["content"] for m in r["messages"]]) for r in found if r["participant"] == "ann" and r["conversation"] == 1)
    assert [p for p, _ in ann] == list(range(60)) and all(len(m) == 10 for _, m in ann[:-1])
    told = [m for _, part in ann for m in part]
    assert told[:300] == ["same"] * 300 and sorted(told[300:505]) == [f"m{i:04}" for i in range(205)] and told[505:] == [f"t{i}" for i in range(90)]
    assert [m["content"] for r in sorted((r for r in found if r["conversation"] is None), key=lambda r: r["part"]) for m in r["messages"]] == [
        str(i) for i in range(25)]


def test_url_scores_equal_a_plain_model(spark):
    draw = random.Random(9)
    urls = [f"http://{draw.choice(['ok', 'bad', 'new'])}{i % 9}.{draw.choice(['com', 'org'])}/{''.join(draw.choices('abcxyz/', k=draw.randrange(12)))}" for i in range(150)]
    rules = {f"ok{i}.com/": "allow" for i in range(9)} | {f"bad{i}.com/": "block" for i in range(9)}
    found = url_filter.judge(spark.createDataFrame([(i % 140, u) for i, u in enumerate(urls)], "id long, url string"), "url", "id", rules).collect()
    counts = {"allow": Counter(), "block": Counter()}
    spelled = lambda r: "^" * url_filter.ORDER + re.sub("[1-9]", "0", r["host"] + r["path"]) + "$"
    for row in found:
        text = spelled(row)
        for end in range(url_filter.ORDER, len(text)) if row["rule"] else ():
            for n in range(url_filter.ORDER + 1):
                # characters up to this one, and contexts of this one
                counts[row["verdict"]]["run", text[end + 1 - n:end + 1]] += 1
                counts[row["verdict"]]["context", text[end - n:end]] += 1

    def ratio(text):
        total = 0
        for end in range(url_filter.ORDER, len(text)):
            chance = {}
            for kind, seen in counts.items():
                p = 1 / 64
                for n in range(1, url_filter.ORDER + 1):
                    p = (seen["run", text[end + 1 - n:end + 1]] + 0.5 * p) / (seen["context", text[end + 1 - n:end]] + 0.5)
                chance[kind] = math.log(p)
            total += chance["allow"] - chance["block"]
        return total / (len(text) - url_filter.ORDER)

    free = [r for r in found if r["rule"] is None]
    offsets = [r["score"] - ratio(spelled(r)) for r in free]
    assert len(free) > 30 and max(offsets) - min(offsets) < 1e-9


def test_shards_of_an_empty_table(spark, rank_file):
    folder, total = token_shards.write_shards(spark.createDataFrame([], "text string"), "text", rank_file)
    assert total == 0 and token_shards.read_records(spark, folder, rank_file).count() == 0


def test_url_rules_and_parts(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1?q", "http://example.net", "noscheme/x", None, "x://h#f", "http://xnet/"] * 3
    rules = {"net/": "block", "example.net/en/": "allow"}
    frame = spark.createDataFrame(list(enumerate(urls)), "page long, url string")
    found = {r["page"]: r for r in url_filter.judge(frame, "url", "page", rules).collect()}
    assert [tuple(found[i][c] for c in ("host", "path", "rule")) for i in range(7)] == [
        ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("", "", None),
        ("", "", None), ("h", "", None), ("xnet", "/", None)]
    assert found[0]["verdict"] == "block" and found[1]["verdict"] == "allow"
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}


def test_urls_without_a_rule_follow_similar_ones(spark):
    rows = [(i, f"http://{'spam' if i % 2 else 'news'}{i % 7}.com/{'win' if i % 2 else 'story'}/{i}") for i in range(200)]
    rows += [(900, "http://spamwin.org/win/7"), (901, "http://newsroom.org/story/7")]
    rules = {f"{kind}{i}.com/": verdict for kind, verdict in (("spam", "block"), ("news", "allow")) for i in range(7)}
    found = {r["id"]: r["verdict"] for r in url_filter.judge(spark.createDataFrame(rows, "id long, url string"), "url", "id", rules).collect()}
    assert (found[900], found[901]) == ("block", "allow")
