"""Periodic runs against brute force, on texts made up for the tests."""

import random

import pytest

from voyagelens.llm import repetition


def brute_force(words, least):
    """All maximal runs with their smallest period."""
    runs = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                part = words[start:end + period]
                if not any(part[:-q] == part[q:] for q in range(1, period)):
                    runs.add((start, end - start + period, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def some_texts():
    draw = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a " * 12, "a " * 11, "a " * 500, "a b " * 6 + "a", "x\x1fy\xa0z " * 12, "ab " * 7 + "\n" + "ab\r" * 7]
    for _ in range(300):
        words = [draw.choice("abcdefgh"[:draw.choice([2, 3, 8])]) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            part = [draw.choice("abcd") for _ in range(draw.randrange(1, 9))] * draw.randrange(2, 6)
            at = draw.randrange(len(words) + 1)
            words[at:at] = part
        texts.append(" ".join(words))
    return texts + texts[:20]


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_equal_brute_force(least):
    texts = some_texts()
    for text, (runs, rest) in zip(texts, repetition._in_texts(texts, least)):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        want = brute_force(words, least)
        assert [tuple(r) for r in runs.tolist()] == want
        assert rest == collapsed(words, want)


@pytest.mark.parametrize("chars", [1, 500, 10 ** 9])
def test_texts_keep_their_order(spark, chars):
    texts = some_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    rows = frame.select("id", repetition.repeated_runs(frame["text"], chars_at_once=chars).alias("r")).select("id", "r.*").collect()
    want = list(repetition._in_texts(texts, 12))
    assert {r["id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in rows} == {
        i: ([tuple(x) for x in runs.tolist()], rest) for i, (runs, rest) in enumerate(want)}
    assert frame.limit(0).select(repetition.repeated_runs(frame["text"])).count() == 0
