"""Aligned tokens of two tokenizers against a plain computation, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers as hf

from voyagelens.llm import alignment, bpe, jobs

WORDS = ["the", "of", "naïve", "漢字かな", "don't", "🙂🙃", "12,345.67", "x\ny", "<|endoftext|>", "</s>", "Ελλάδα", "é", "a\x1fb"]


def some_texts():
    draw = random.Random(5)
    gaps = [" "] * 12 + ["  ", "\n", " \n ", "\t", " ", "   "]
    texts = [None, "", " ", "a", " a", "a ", "  a  b ", "with ▁ sign", "漢" * 300, "x" * 400]
    texts += ["".join(draw.choice(WORDS) + draw.choice(gaps) for _ in range(draw.randrange(1, 80))) for _ in range(60)]
    return texts + texts[-5:]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(files, text):
    """Token counts, groups and links, token by token."""
    a_model, b_model = hf.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(bpe.byte_characters())}
    a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
         for i in (b_model.encode(text) if text else [])]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return 0, 0, [], []
    spans = []
    for side in (a, b):
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        spans.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    common = {e for *_, e in spans[0]} & {e for *_, e in spans[1]}
    found, low = [], 0
    for high in sorted(common):
        found.append([[i for i, s, e in side if s >= low and e <= high] for side in spans])
        low = high
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return len(a), len(b), found, links


def test_documents_equal_plain_alignment(spark, tmp_path, files):
    texts = some_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no key", "x"), (3, "a", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(f"{tmp_path}/documents.parquet")
    whole = [plain_alignment(files, t) for _, t, _ in rows]
    count = Counter(pair for *_, links in whole for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = []
    for (doc, _, _), (n_a, n_b, found, links) in zip(rows, whole):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        want.append((doc, n_a, n_b, len(found), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if n_a else ""))
    assert sorted(map(tuple, jobs.aligned_tokens(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("chars", [5, 60])
def test_long_texts_in_parts_equal_whole_texts(spark, files, chars):
    rows = list(enumerate(some_texts())) + [(1000, " ".join(WORDS * 40)), (1000, " ".join(WORDS * 40)), (None, " ".join(WORDS * 9))]
    frame = spark.createDataFrame(rows, "id int, text string")
    cut, whole = (sorted(map(tuple, alignment.align(frame, "id", "text", *files, part_chars=n).collect()), key=str) for n in (chars, 10 ** 6))
    assert cut == whole and len(cut) == len(rows)


def test_fragments_join_in_any_order(files):
    draw = random.Random(6)
    for text in filter(None, some_texts()):
        found, same = alignment.tokenizers(*files).encode([text])
        if not same[0]:
            continue
        tokens = a, a_ends, b, b_ends = found.a, found.a_ends, found.b, found.b_ends
        edges = sorted({0, a_ends[-1], *(draw.randrange(a_ends[-1] + 1) for _ in range(6))})
        found = []
        for low, high in zip(edges, edges[1:]):
            in_a, in_b = ((ends > low) & (ends <= high) for ends in (a_ends, b_ends))
            found.append(alignment.fragment(a[in_a], a_ends[in_a], b[in_b], b_ends[in_b]))
        while len(found) > 1:
            at = draw.randrange(len(found) - 1)
            found[at:at + 2] = [found[at] + found[at + 1]]
        whole, joined = alignment.groups(*tokens), (alignment.BEGIN + found[0])
        assert (joined.closed.text, joined.closed.count, len(joined.tail)) == (whole.text, whole.count, 0)
        assert joined.closed.pairs.tolist() == whole.pairs.tolist() and joined.closed.links.tolist() == whole.links.tolist()


def test_frequent_words_are_encoded_once(files):
    both, seen = alignment.Tokenizers(*files, most_words=40), Counter()
    model = both._a

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.update(" ".join(texts).split())
            return model.encode_batch_fast(texts, **options)

    both._a = Recorder()
    for i in range(30):
        text = "often used " + " ".join(f"rare{i}x{k}" for k in range(10))
        found, same = both.encode([text])
        assert same[0] and found.a.tolist() == model.encode(" " + text, add_special_tokens=False).ids
    assert seen["often"] == seen["used"] == 1


def test_words_beside_a_changed_word_stay_right(files):
    # a composed ligature and a word mark, which a tokenizer may change, among plain words and wide spaces
    texts = ["one two", "three \ufb01ve \u2581 six", "two\u3000 three", "four \x85 one", None, "", "six one two "]
    both = alignment.Tokenizers(*files)
    found, same = both.encode(texts)
    whole = [plain_alignment(files, t) for t in texts]
    assert np.diff(np.searchsorted(found.a_ends, found.edges, side="right"), prepend=0).tolist() == [n for n, *_ in whole]
    assert np.diff(np.searchsorted(found.b_ends, found.edges, side="right"), prepend=0).tolist() == [n for _, n, *_ in whole]
    assert same.tolist() == [not t or n > 0 for t, (n, *_) in zip(texts, whole)]


def test_empty_table(spark, files):
    assert alignment.align(spark.createDataFrame([], "id int, text string"), "id", "text", *files).count() == 0
