"""Operators on single texts, on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voyagelens.llm import bpe, fingerprints, language_id, mixing, toxicity

ODD_TEXTS = [None, "", " ", "\n\n  a", "a  b   c ", "it's 12 o'clock", "é漢🙂 ß", "x" * 3000, "tab\tand\r\nline  ", "a\x1cb \x85 c"]


def test_bpe_equals_tiktoken(rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(rank_file), special_tokens={})
    codec = bpe.Codec(rank_file, cached_chunks=50)
    draw = random.Random(3)
    texts = ODD_TEXTS[1:] + ["".join(draw.choices(" \n\ta'bs é1.,!漢🙂", k=draw.randint(0, 20))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
        assert codec.decimal(ids) == ",".join(map(str, ids)).encode()


def test_token_ids_replace_the_texts(spark, rank_file):
    rows = [(i, t, [i]) for i, t in enumerate(ODD_TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>").coalesce(1)
    found = bpe.token_ids(frame, "text", rank_file, rows_at_once=3).collect()
    codec = bpe.Codec(rank_file)
    assert [(r["doc_id"], r["text"], r["ids"]) for r in found] == [(i, codec.encode(t).tolist(), [i]) for i, t in enumerate(ODD_TEXTS)]
    assert bpe.token_ids(frame.limit(0), "text", rank_file).count() == 0


def test_bpe_columns_round_trip_with_offsets(spark, rank_file):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "id int, text string")
    encoded = rows.withColumn("t", bpe.encode(F.col("text"), rank_file))
    found = encoded.select("text", "t.*", bpe.decode(F.col("t.ids"), rank_file).alias("bytes")).collect()
    for row in found:
        text = row["text"] or ""
        assert bytes(row["bytes"]).decode() == text
        covered = {c for a, b in zip(row["starts"], row["ends"]) for c in range(a, b)}
        assert covered == set(range(len(text)))
    digests = rows.select("text", bpe.round_trip_digests(F.col("text"), rank_file).alias("d")).select("text", "d.*").collect()
    assert all(r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in digests)


def test_equal_texts_have_equal_fingerprints_and_edits_stay_near(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = " ".join(draw.choices(words, k=400))
    other = " ".join(draw.choices(words, k=400))
    rows = [(1, base), (2, base), (3, base + " one more"), (4, other), (5, None), (6, "")]
    prints = {r["id"]: r["fingerprint"] for r in fingerprints.fingerprints(
        spark.createDataFrame(rows, "id int, text string"), "text", ["id"]).collect()}
    differ = lambda a, b: ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count()
    assert prints[1] == prints[2] and prints[5] == prints[6]
    assert differ(1, 3) < 10 < differ(1, 4)


@pytest.mark.parametrize("tile_rows", [5, 128])
def test_near_fingerprints_equal_brute_force(spark, tile_rows):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for v in values]
    # one large group of near copies
    values += [values[0] ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 2))) for _ in range(60)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    near = {a: {b for b in signed if 0 < ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3} for a in signed}

    def lowest(start):
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    frame = spark.createDataFrame([(v,) for v in [*signed, None]], "fingerprint long")
    found = {r["fingerprint"]: (r["near"], r["class_id"]) for r in fingerprints.near_classes(frame, tile_rows=tile_rows).collect()}
    assert found == {v: (sum(b in near[v] for b in signed), lowest(v)) for v in signed}


def test_next_keys_run_down_and_around(spark):
    keys = [*range(0, 900, 3), 10 ** 12]
    found = fingerprints.next_keys(spark.createDataFrame([(k,) for k in [*keys, None]], "k long"), "k").collect()
    assert {r["key"]: r["next_key"] for r in found} == dict(zip(keys, [keys[-1], *keys]))
    assert fingerprints.next_keys(spark.createDataFrame([], "k long"), "k").isEmpty()


def test_mix_meets_targets_and_keeps_columns(spark):
    draw = random.Random(4)
    rows = [(i, "a" if i % 3 == 0 else draw.choice(["b", "c", None]), draw.randint(0, 40), "kept") for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, source string, words long, target string")
    plan = mixing.plan_mix(frame, "source", F.col("words"), "id").select("row.id", "row.source", "size", "target", "copies", "source_size").toPandas()
    assert len(plan) == len(rows) and plan["copies"].between(0, 2).all()
    plan["taken"] = plan["copies"] * plan["size"]
    by = plan.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by["taken"] - by["target"]) <= 40).all()
    assert by["target"].sum() == pytest.approx(1.5 * by["source_size"].sum())
    mixed = mixing.mix(frame, "source", F.col("words"), "id")
    assert mixed.columns == frame.columns and mixed.count() == plan["copies"].sum()
    assert mixing.mix(frame.limit(0), "source", F.col("words"), "id").count() == 0


def test_targets_stop_at_twice_the_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(totals).collect()}
    # 315 in all: a stops at 20, b would get 2/3 of 295 = 196.7
    assert found == pytest.approx({"a": 20, "b": 295 * 2 / 3, "c": 295 / 3, None: 0})


def test_language_of_held_out_texts(spark):
    # made-up languages: words from two sets of syllables
    draw = random.Random(5)
    def text(parts):
        return " ".join("".join(draw.choices(parts, k=3)) for _ in range(40))
    sets = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["ster", "ung", "sch", "el"]}
    rows = [(i, text(sets[name]), name) for i, name in enumerate(["xx", "yy"] * 60)]
    rows += [(1000, "no language", None), (1001, None, "xx")]
    models = language_id.fit(spark.createDataFrame(rows, "id long, text string, lang string"), "text", "lang", "id")
    fresh = [(text(sets["xx"]), "xx"), (text(sets["yy"]), "yy"), (None, "und"), ("", "und"), ("12 !?", "und")]
    frame = spark.createDataFrame(fresh, "text string, want string")
    for row in frame.select("want", language_id.predict(F.col("text"), models).alias("p")).select("want", "p.*").collect():
        assert row["language"] == row["want"] and 0 <= row["score"] <= 1
        assert row["rejected"] == (row["want"] == "und")


def test_toxic_texts_are_found_with_exact_neighbours(spark):
    draw = random.Random(6)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    marks = ["grumblex", "snarlor", "hissel"]  # invented insults
    def text(toxic):
        return " ".join(draw.choices(words, k=60) + (draw.sample(marks, 2) if toxic else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "x", None)]
    examples = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic int"), "text", "toxic", "id")
    fresh = spark.createDataFrame([(text(True), 1), (text(False), 0), (None, 0), ("", 0)], "text string, want int")
    for row in fresh.select("want", toxicity.score(F.col("text"), examples).alias("s")).select("want", "s.*").collect():
        assert (row["score"] >= 0.7) == bool(row["want"])
    # every example with words is in the index, and the search equals a comparison with all of them
    assert len(examples.keys) == 401 and all(len(rows) for rows, _ in examples.nearest([t for _, t, _ in rows[:400]]))
    known = sorted({w for _, t, _ in rows[:400] for w in toxicity.count_words(t)})
    weight = dict(zip(known, examples.weights[toxicity._numbers(examples.vocabulary.value, known)]))
    vectors = {}
    for key, words_of, _ in rows[:400]:
        vector = {w: (1 + np.log(n)) * weight[w] for w, n in toxicity.count_words(words_of).items()}
        norm = np.sqrt(sum(v * v for v in vector.values()))
        vectors[key] = {w: v / norm for w, v in vector.items()}
    for key in range(40):
        own = vectors[key]
        brute = sorted((sum(v * other.get(w, 0) for w, v in own.items()) for other in vectors.values()), reverse=True)
        found, cosines = examples.nearest([rows[key][1]])[0]
        assert examples.keys[found[0]] == key and np.allclose(cosines, brute[:examples.neighbours], atol=1e-5)


def test_one_marking_word_does_not_make_a_long_text_toxic(spark):
    draw = random.Random(8)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    marks = ["grumblex", "snarlor", "hissel", "drobnik"]  # invented insults
    rows = [(i, " ".join(draw.choices(words, k=60) + (draw.sample(marks, 3) if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(400)]
    examples = toxicity.fit(spark.createDataFrame(rows, "id long, text string, toxic int"), "text", "toxic", "id")
    chance, _, cosines = examples.score([" ".join([*draw.choices(words, k=1500), "snarlor"])])[0]
    assert chance < 0.5 and cosines.max() < 0.7
    assert examples.score([" ".join([*draw.choices(words, k=60), *marks[:3]])])[0][0] >= 0.7


def test_search_skips_no_better_example():
    draw = np.random.default_rng(3)
    table = (draw.random((700, 40)) < draw.random(40) ** 3) * draw.random((700, 40)).astype(np.float32)
    table[::50] = table[1]
    rows, terms = np.nonzero(table)
    index = toxicity.Postings(terms, rows, table[rows, terms], 40, block=16)
    queries = table[:200] * draw.random((200, 1))
    skip = [i if i % 2 else -1 for i in range(200)]
    for i, (found, sums) in enumerate(index.nearest([(np.flatnonzero(q), q[q > 0]) for q in queries], 15, skip)):
        want = table.astype(float) @ queries[i]
        want[skip[i]] *= skip[i] < 0
        best = np.lexsort((np.arange(700), -np.round(want, 9)))[:15]
        assert found.tolist() == best[want[best] > 0].tolist() and np.allclose(sums, want[found])


def test_fits_on_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string, lang string, toxic int")
    frame = spark.createDataFrame([("some text",)], "text string")
    models = language_id.fit(none, "text", "lang", "id")
    examples = toxicity.fit(none, "text", "toxic", "id")
    row = frame.select(language_id.predict(F.col("text"), models)["language"], toxicity.score(F.col("text"), examples)["score"]).first()
    assert tuple(row) == ("und", 0.0)


def test_languages_of_short_texts_have_no_limit_and_texts_are_scored_once(spark, capsys):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat sat on the mat again", "en"), ("hej", "sv")] * 30)]
    frame = spark.createDataFrame(rows, "id long, text string, lang string")
    models = language_id.fit(frame, "text", "lang", "id")
    assert np.isfinite(models.limits).tolist() == [True, False]
    language_id.own_entropies(frame.select("text", F.col("lang").alias("language")), models).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_numbers_are_no_letters(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat sat on the mat", "en"), ("die katze sitzt auf der matte", "de")] * 30)]
    models = language_id.fit(spark.createDataFrame(rows, "id long, text string, lang string"), "text", "lang", "id")
    texts = ["½", "² ³", "12 _ !", "", None, "x²", "the ½ cat"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", language_id.predict(F.col("text"), models)["language"]).collect()
    assert [r[1] == "und" for r in found] == [True] * 5 + [False] * 2
