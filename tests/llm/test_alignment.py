"""Token alignment against plain Python, on small texts made up for the test."""

import functools
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tessera.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = (os.path.join(FOLDER, x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def made_up():
    rng = random.Random(3)
    words = ["token", "Überraschung", "naïveté", "<|endoftext|>", "1234567", "日本語の文章", "\n\n", "  ", "don't", "x" * 40, "\t\x00", "🙂"]
    texts = [None, "", " ", "a▁b", "one", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40))]
    return [*enumerate(texts), (5, texts[5]), (None, texts[6]), (99, " ".join(words * 40))]


@functools.cache
def vocabularies():
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=MODEL)


def plain(text):
    """The groups of one text, by walking along both sides."""
    byte_level, model = vocabularies()
    shown = bytes(range(33, 127)) + bytes(range(161, 173)) + bytes(range(174, 256))
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    a = [(i, bytes(value[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in (model.encode(text) if text else [])]
    if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
        return [], [], [], []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [tuple([i for (i, _), e in zip(side, own, strict=True) if low < e <= high] for side, own in zip((a, b), ends, strict=True))
              for low, high in zip([0, *cuts], cuts, strict=False)]
    links = [(i, j) for (i, x), e in zip(a, ends[0], strict=True) for (j, y), f in zip(b, ends[1], strict=True) if e - len(x) < f and f - len(y) < e]
    return a, b, groups, links


def test_link_report(spark):
    rows = made_up()
    want, found = Counter(), [plain(text) for _, text in rows]
    pairs = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, second), count in pairs.items():
        most[second] = max(count, most.get(second, 0))
    for (key, _), (a, b, groups, links) in zip(rows, found, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best, total = sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links)
        want[key, len(a), len(b), len(groups), len(links), best, total, text and hashlib.sha256(text.encode()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, alignment.link_report(docs, RANKS, MODEL).collect())) == want


def test_rare_pairs_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame(made_up(), "doc_id long, text string")
    whole = Counter(map(tuple, alignment.link_report(docs, RANKS, MODEL).collect()))
    for known in (0, 3):
        monkeypatch.setattr(alignment, "KNOWN", known)
        assert Counter(map(tuple, alignment.link_report(docs, RANKS, MODEL).collect())) == whole


def test_groups_hold_the_same_bytes(spark):
    docs = spark.createDataFrame([(1, "naïveté 123", "clash")], "doc_id long, text string, a_ids string")
    row = alignment.align(docs, RANKS, MODEL).first()
    assert row.a_ends[-1] == len(row.a_ids) and row.b_ends[-1] == len(row.b_ids) and len(row.a_ends) == len(row.b_ends)
    assert alignment.link_report(docs.where("false"), RANKS, MODEL).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_shared_cuts(seed):
    rng = np.random.default_rng(seed)
    texts, a, b = [0], [], []
    for begin in range(0, 4000, 100):
        for side, share in ((a, 0.6), (b, 0.3)):
            side.append(np.append(begin + 1 + np.flatnonzero(rng.random(99) < share), begin + 100))
        texts.append(texts[-1] + len(a[-1]))
    a, b = np.concatenate(a), np.concatenate(b)
    assert alignment.shared_cuts(a, b, np.array(texts)).tolist() == np.flatnonzero(np.isin(a, b)).tolist()
