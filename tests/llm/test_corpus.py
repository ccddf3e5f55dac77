"""Corpus operators against plain Python, on small texts made up for the tests."""

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import boilerplate, bpe, fm_index, gru, licenses, likelihood, near_copies, positions, quality, repeats, shards, suffix_buckets

SCHEMA = "doc_id long, text string, source string, n_words string, _row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up():
    """Copies, near copies, a shared passage, shared lines, repeats within a text, odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = text(60), text(300)
    texts = [None, "", "   \n ", "one", "Two words", long, long, long.replace(" ", "  ", 3), long + " more", "x " * 200, text(3000)]
    texts += [text(30) + " " + passage + "\n" + text(30) for _ in range(6)] + [f"{text(20)}\nShared menu line\n{text(20)}" for _ in range(12)]
    for _ in range(4):
        part = long.split()
        part[rng.randrange(300)] = "changed"
        texts.append(" ".join(part))
    rows = [(i, t, f"site{i % 12}", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, (5, long, "site5", "clash", "clash"), (None, "no id " * 30, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (quality.judge(empty), boilerplate.remove_shared_lines(empty), licenses.scan(empty), near_copies.near_copies(empty),
                positions.overlap(empty, items), fm_index.remove_repeated_passages(empty), suffix_buckets.remove_repeated_strings(empty),
                likelihood.log_likelihoods(empty)):
        assert out.count() == 0


def windows(units, width):
    return [tuple(units[i : i + width]) for i in range(len(units) - width + 1)]


def without_repeats(texts, width):
    seen = Counter(w for t in texts for w in windows(t, width))
    out = []
    for t in texts:
        gone = {j for i, w in enumerate(windows(t, width)) if seen[w] > 1 for j in range(i, i + width)}
        out.append([u for i, u in enumerate(t) if i not in gone])
    return out


def test_repeated_passages(docs):
    texts = [WORD.findall(r[1] or "") for r in made_up()]
    got = fm_index.remove_repeated_passages(docs, 20).collect()
    assert Counter(r.kept for r in got) == Counter(" ".join(t) for t in without_repeats(texts, 20))


def test_a_long_passage_is_matched_in_few_steps(monkeypatch):
    steps, extend = [], fm_index.Index.extend
    monkeypatch.setattr(fm_index.Index, "extend", lambda self, *a: steps.append(1) or extend(self, *a))
    passage = " ".join(f"w{i}" for i in range(5000))
    starts, ends, which = fm_index.repeated_words(pa.array([f"one {passage}", f"{passage} other"]), np.ones(2, np.int64), 35)
    held = [set() for _ in range(2)]
    for start, end, text in zip(starts, ends, which, strict=True):
        held[text].update(range(start, end))
    assert held == [set(range(1, 5001)), set(range(5000))] and len(steps) < 1000


def test_strings_are_keyed_in_little_memory():
    text = pa.array(["".join(f"{i} " for i in range(400_000))])
    tracemalloc.start()
    try:
        covered = sum(int((units - 399).sum()) for _, _, units, *_ in repeats.segments(text, repeats.BYTES, 400))
        assert covered == len(text[0].as_py()) - 399 and tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_long_keys_of_repeated_strings_take_little_memory():
    """Texts made up for the test, half of each repeated in the next."""
    rng = np.random.default_rng(3)
    parts = [rng.integers(97, 123, 1000, dtype=np.uint8).tobytes() for _ in range(801)]
    bodies = pa.array([a + b for a, b in itertools.pairwise(parts)], pa.binary())
    copies = np.ones(len(bodies), np.int64)
    suffix_buckets.repeated_strings(bodies, copies, 400)
    tracemalloc.start()
    starts, ends, which = suffix_buckets.repeated_strings(bodies, copies, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * 2000 * len(bodies)
    assert np.bincount(which, ends - starts).tolist() == [1000, *[2000] * (len(bodies) - 2), 1000]


def test_repeated_strings(docs):
    texts = [(r[1] or "").encode() for r in made_up()]
    got = suffix_buckets.remove_repeated_strings(docs, 70).collect()
    assert Counter(bytes(r.kept) for r in got) == Counter(map(bytes, without_repeats(texts, 70)))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies(docs, width, percent):
    rows = made_up()
    sets = [set(windows(w, min(width, len(w)))) if (w := WORD.findall((r[1] or "").lower())) else set() for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if x == root[i] else x for x in root]
    least = {k: min((r[0] for r, x in zip(rows, root, strict=True) if x == k and r[0] is not None), default=None) for k in root}
    want = Counter((r[0], len(s), least[k]) for r, s, k in zip(rows, sets, root, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, width, percent).collect()) == want


@pytest.mark.parametrize("percent", [80, 90])
def test_links_at_the_limit(spark, percent):
    """Texts that only just link, or just don't, whether words are missing or swapped."""
    rng, rows, want = random.Random(percent), [], {}
    for size in [*range(5, 60), 190, 1000]:
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(6, 12))) for _ in range(size)]
        fewer, swapped = -(-percent * size // 100), -(-2 * percent * size // (100 + percent))
        for shared, added in ((fewer, 0), (fewer - 1, 0), (swapped, size - swapped), (swapped - 1, size - swapped + 1)):
            first = len(rows)
            kept = rng.sample(words, shared) + [f"{'new' * rng.randint(1, 4)}{first}x{k}" for k in range(added)]
            # Each pair has a mark of its own, so that pairs of one size don't link.
            mark = lambda w: f"{w}{first}"
            rows += [(first, " ".join(map(mark, words))), (first + 1, " ".join(map(mark, kept)))]
            linked = 100 * shared >= percent * (size + added)
            want |= {first: first, first + 1: first if linked else first + 1}
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 1, percent)
    assert {r.doc_id: r.component_id for r in found.collect()} == want


@pytest.mark.parametrize("percent", [80, 90])
def test_sifting_loses_no_link(percent):
    """Made-up sets around the sizes where sketches get more buckets."""
    rng, sets = np.random.default_rng(percent), []
    for size in [*rng.integers(5, 40, 30), *rng.integers(480, 540, 40), *rng.integers(1000, 1060, 20)]:
        whole = rng.integers(0, 2**63, size).astype(np.uint64)
        sets += [whole, whole[: -(-percent * size // 100)], rng.integers(0, 2**63, size).astype(np.uint64)]
    table = pa.table({"pivot": [0] * len(sets), "node": range(len(sets)), "copy": [""] * len(sets), "n_shingles": [len(x) for x in sets], "sketch": [near_copies.sketch(x) for x in sets]})
    kept = set(near_copies.sift_region(percent)(table)["node"].to_pylist())
    assert kept >= {i for i in range(len(sets)) if i % 3 < 2} and len(kept) < 0.75 * len(sets)


def test_regions_split_by_pivots_lose_no_link():
    rng = np.random.default_rng(3)
    centres = [rng.integers(0, 2**60, 60) for _ in range(5)]
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.06]), rng.integers(0, 2**60, 60), centres[i % 5])).astype(np.uint64) for i in range(400)]
    region = near_copies.Region(sets, 90)
    region.join(np.arange(400))
    plain = near_copies.Region(sets, 90)
    for i in range(400):
        plain.unite(i, np.flatnonzero(plain.distances(i, np.arange(400))[1]))
    pairs = lambda roots: {tuple(np.flatnonzero(roots == r)) for r in np.unique(roots)}
    assert pairs(region.root) == pairs(plain.root)


def test_benchmark_overlap(spark, docs):
    rows = made_up()
    passage = " ".join(rows[11][1].split()[35:60])
    items = spark.createDataFrame([(1, passage.upper().replace(" ", ", ")), (2, "one"), (3, None), (4, "not there at all")], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    runs = {w for i in items.collect() if (u := split(i.text)) for w in windows(u, min(10, len(u)))}
    want = Counter()
    for r in rows:
        u = split(r[1])
        want[r[0], len(u), len({j for n in (1, 4, 10) for i, w in enumerate(windows(u, n)) if w in runs for j in range(i, i + n)})] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in positions.overlap(docs, items).collect()) == want


def test_index_has_small_row_groups(spark, tmp_path):
    long = spark.range(0, positions.ROWS + 2, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), positions.GROUP + 1).alias("text"))
    assert positions.build_index(long, str(tmp_path / "index")).count() == positions.ROWS + 2
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    assert max(m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)) == positions.ROWS


def test_phrases_nearby(spark, tmp_path):
    index = positions.build_index(spark.createDataFrame([(1, "red, then a green hat"), (2, "green red"), (3, "red one two three four green")], "doc_id long, text string"), str(tmp_path / "index"))
    phrases = positions.phrases_of(spark.createDataFrame([(9, "red green")], "item_id long, text string"), 10)
    assert positions.search(index, phrases).count() == 0
    assert {(r.start, r.end) for r in positions.search(index, phrases, slop=2).collect()} == {(0, 4), (0, 2)}


def test_token_ids_in_chunks(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=merges, special_tokens={})
    encoded = bpe.encode(docs, ranks, size=100, overlap=8)
    got = bpe.decode(encoded, ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((r[0], tuple(plain.encode_ordinary(r[1] or ""))) for r in made_up())
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in got)


def test_shards_hold_every_row_once(docs, tmp_path):
    out = shards.write_shards(docs, str(tmp_path / "s"), shards=4, bucket_bytes=2000).withColumn("grown", shards.shard_of("doc_id", 5)).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(r[:2] for r in made_up())
    for k in range(4):
        own = [r.slot for r in out if r.shard == k]
        assert sorted(own) == list(range(len(own)))
    assert all(r.grown in (r.shard, 4) for r in out)


def test_shards_are_numbered_in_place(spark, docs, tmp_path, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shards.write_shards(docs, str(tmp_path / "s"), shards=4, bucket_bytes=2000).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_shared_lines_go(docs):
    out = boilerplate.remove_shared_lines(docs, min_sites=6).collect()
    assert sum(r.n_removed for r in out) == 12 and not any("Shared menu" in (r.text or "") for r in out)
    assert len(out) == len(made_up())


def test_articles_stay_once(spark):
    """Of an article that twelve sites print beside lines of their own one copy stays; menus go from every page."""
    lines = [f"Line {i} of an article that others print too." for i in range(30)]
    rows = [("copy", "\n".join(lines[:15]), f"site{i}") for i in range(12)]
    rows += [("near", "\n".join([*lines[15:], f"Seen {i}"]), f"site{i}") for i in range(12)]
    rows += [("own", f"Menu\nWhat only page {i} says", f"site{i}") for i in range(12)]
    out = boilerplate.remove_shared_lines(spark.createDataFrame(rows, "kind string, text string, source string")).collect()
    assert Counter((r.kind, r.text) for r in out if r.kind != "near") == Counter(rows_of("copy", rows) + [("own", f"What only page {i} says") for i in range(12)])
    near = [r.text for r in out if r.kind == "near"]
    assert sum(x in dict.fromkeys(r[1] for r in rows) for x in near) == 1 and sum(x.startswith("Seen") for x in near) == 11


def rows_of(kind, rows):
    return [r[:2] for r in rows if r[0] == kind]


def test_shared_lines_against_plain_python(spark):
    """Made-up pages of menu lines, long passages and lines of their own, on a few sites."""
    rng = random.Random(11)
    common = [*(f"Menu  {i}" for i in range(8)), *(" ".join(rng.choices("abcdefgh", k=30)) for _ in range(6))]
    rows = []
    for i in range(60):
        at = rng.randrange(14)
        lines = [f"own {i} {k}" for k in range(3)] + common[at : at + rng.randint(0, 6)] + ["", rng.choice(common).upper()]
        rows.append((i, "\n".join(lines), rng.choice([None, *(f"site{k}" for k in range(9))]), "clash", "clash"))
    key, digest = lambda x: " ".join(x.lower().split()), lambda x: hashlib.md5(x.encode()).digest()
    sites = {}
    for _, text, site, *_ in rows:
        for line in text.split("\n"):
            sites.setdefault(key(line), set()).add(site)
    shared = {line for line, on in sites.items() if line and len(on - {None}) >= 6}
    passages = {}
    for _, text, *_ in rows:
        lines = [key(x) for x in text.split("\n") if key(x)]
        for is_shared, run in itertools.groupby(lines, shared.__contains__):
            run = list(run)
            if is_shared and sum(len(x.split()) for x in run) >= 50:
                for line in run:
                    passages[line] = min(passages.get(line, b"\xff"), digest(text))
                    passages[line, digest(text)] = True
    stays = lambda line, text: key(line) not in shared or passages.get(key(line)) == digest(text) and (key(line), digest(text)) in passages
    want = {i: "\n".join(x for x in text.split("\n") if stays(x, text)) for i, text, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA.replace("_row string", "digest string")).repartition(3)
    out = boilerplate.remove_shared_lines(docs, min_sites=6)
    assert {r.doc_id: r.text for r in out.collect()} == want and len(passages) and out.where("digest = 'clash'").count() == 60


def test_licence_notices(spark):
    texts = spark.createDataFrame([(1, "Code.\nReleased under the MIT license!\nEnd"), (2, None), (3, "the MIT mascot")], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.scan(texts).collect()] == [(1, "MIT")]


def test_rules_keep_rows_whole(docs):
    kept = quality.keep_passing(docs, (quality.Rule("length", "n_words", 50), quality.Rule("repeats", "repeat_word_share", None, 0.5)))
    assert kept.columns == docs.columns and kept.where("doc_id in (9) or text is null").count() == 0
    assert kept.where("doc_id = 10 and n_words = 'clash'").count() == 1


def test_licence_notices_beside_other_text(spark):
    """Made-up headers and sentences around notices."""
    notice = dict(licenses.TEMPLATES[3:4])["MIT"].split()
    header = ["# Copyright 2020 Some One", "#", *("# " + " ".join(notice[i : i + 10]) for i in range(0, len(notice), 10)), "#", "# The notice above shall be included in all copies.", "import os"]
    rows = [(1, "\n".join(header)), (2, "\n".join(x for x in header if x != "#")), (3, "This article is free to share. Licensed under CC BY 4.0."),
            (4, "Licensed under CC BY-SA 4.0. The pictures are not free: all rights reserved.")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (3, "CC-BY-4.0"), (4, "CC-BY-SA-4.0"), (4, "all-rights-reserved")]


def test_long_clean_texts_are_kept(spark):
    rng = random.Random(1)
    words = ["the", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(20))]
    book = " ".join(rng.choice(words) + rng.choice("abcdefghijklmnopqrst") if i % 9 else "the" for i in range(120_000))
    row = quality.judge(spark.createDataFrame([(1, book)], "doc_id long, text string")).first()
    assert row.n_words == 120_000 and row.broken_rules == [] and row.kept


def test_model_learns_held_out_texts():
    rng = np.random.default_rng(0)
    tokens = np.cumsum(rng.integers(1, 3, 40_000)) % 32  # each token limits the next to two
    ends = np.arange(0, 40_001, 100)
    model = gru.new_model(np.ones(33), 32)
    trainer = gru.Trainer(model)
    for _ in range(30):
        trainer.learn(gru.Lanes(tokens[:30_000], ends[:301], 32))
    test = gru.Lanes(tokens[30_000:], ends[300:] - 30_000, 32)
    assert gru.score(trainer.model, test, 100).sum() > 0.75 * gru.score(model, test, 100).sum()


def test_model_knows_frequent_words_by_themselves():
    words = np.arange(2000, dtype=np.int64) << 44
    vocabulary = likelihood.Vocabulary(words, np.arange(2000, 0, -1), np.zeros(2000, np.int64), {0: (2_001_000, 2000)})
    model = gru.new_model(vocabulary.counts, vocabulary.full)
    assert vocabulary.full == 992 and model["state"].shape == (16, 48)


def test_long_text_takes_no_room_in_other_lanes():
    ends = np.cumsum([0, 20_000, *[50] * 1000])
    lanes = gru.Lanes(np.zeros(ends[-1], np.int64), ends, 1)
    assert (lanes.target >= 0).sum() == ends[-1] + 1001 and lanes.target.size < 2 * ends[-1]


def test_word_counts(docs):
    out = likelihood.log_likelihoods(docs).toPandas()
    rows, fold = made_up(), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    held = {r.doc_id for r in docs.where(fold == 2).collect()}
    words = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows]
    counts = Counter(w for r, t in zip(rows, words, strict=True) if r[0] not in held for w in t)
    total = sum(counts.values())
    want = sorted(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t) for t in words)
    assert sorted(out.base_score) == pytest.approx(want) and (out.train_tokens == total).all()


def test_likely_rows_hold_all_wanted_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("copy"), F.lit("clash").alias("bucket"))
    found = near_copies.likely_in(rows, rows.where("copy % 100 = 0 or copy is null"), "copy")
    ids = {int(r.copy) for r in found.collect()}
    assert found.columns == rows.columns and ids >= set(range(0, 20_000, 100)) and len(ids) < 300
    assert near_copies.likely_in(rows, rows.limit(0), "copy").count() == 0
