"""Token shards, tokenizer alignment and centroid clusters against plain versions.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import alignment, centroids, grammar, token_ids

BITS = ["hello", "Hello", "wörld", " ", " ", " ", "  ", "\n", " \n", "<|endoftext|>", "</s>", "'s", "don't", "日本語", "😀👍", "▁", "123456", "a", "\t", "ß", "\x1c", "...", "<0x41>", "\x00", "ﬁ", "é"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(600)] + [None, "", " ", "▁ x", "long words " * 30_000]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    return os.path.join(folder, name)


def test_parts_give_the_ids_of_whole_texts(texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(path), token_ids.word_encoder(path)
    distinct, codes, counts = token_ids.parts(pa.array(texts))
    ids, sizes = encoder.ids(distinct, codes)
    found = np.split(ids, np.cumsum(token_ids.per_text(sizes, counts))[:-1])
    assert [f.tolist() for f in found] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("kind,first", [(np.uint16, 65_500), (np.uint32, 70_000)])
def test_grammar_restores_ids_and_never_crosses_documents(kind, first):
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.zipf(1.3, 4000) % 50 + 3, np.full(999, 7), np.tile([5, 6, 5, 6, 9], 400)]).astype(kind)
    ids[::37] = 2
    symbols, rules = grammar.compress(ids, first, end_id=2)
    assert len(symbols) < 0.7 * len(ids) and len(rules) <= np.iinfo(kind).max + 1 - first
    assert (grammar.expand(symbols, rules, first) == ids).all()
    whole = [grammar.expand(np.array([first + k], kind), rules, first) for k in range(len(rules))]
    assert [len(w) for w in whole] == grammar.rule_lengths(rules, first).tolist()
    assert all(2 not in w[:-1] for w in whole)
    for few in (ids[:0], ids[:1]):
        assert (grammar.compress(few, first, 2)[0] == few).all()


def test_shards_round_trip(spark, scratch, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    rows = [(7 * i % 605, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (3, "repeated id", 0), (3, "repeated id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    grammar.write_shards(docs, f"{scratch}/shards", path, shard_ids=2_000)
    found = [tuple(r) for r in grammar.read_documents(spark, f"{scratch}/shards").orderBy("start").collect()]
    whole = Tokenizer.from_file(path)
    encoded = [(i, np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t, _ in rows]
    assert sorted(((i, n, c) for i, _, n, c in found), key=str) == sorted(((i, len(b) // 4, zlib.crc32(b)) for i, b in encoded), key=str)
    assert [i for i, *_ in found] == sorted((i for i, _ in encoded), key=lambda i: (i is not None, i))
    assert [s for _, s, _, _ in found] == np.cumsum([0, *(n for _, _, n, _ in found)])[:-1].tolist()
    shards = spark.read.parquet(f"{scratch}/shards").orderBy("part", "start_in_part").collect()
    assert len(shards) > 3
    shard = max(shards, key=lambda s: s["n_ids"]).asDict()
    ids = grammar.ids_between(shard, 0, shard["n_ids"])
    for start in range(0, shard["n_ids"] - 5, max(1, shard["n_ids"] // 50)):
        assert (grammar.ids_between(shard, start, start + 5) == ids[start : start + 5]).all()
    grammar.write_shards(docs.limit(0), f"{scratch}/none", path)
    assert grammar.read_documents(spark, f"{scratch}/none").count() == 0


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """(n_a, n_b, groups, linked id pairs) found by comparing all ends and all byte ranges."""
    whole = b" " + (text or "").encode()
    if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
        return 0, 0, [], []
    ends = [np.cumsum([len(tokens[i]) for i in ids]).tolist() for ids, tokens in ((a, a_bytes), (b, b_bytes))]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, es) if start < e <= end) for ids, es in zip((a, b), ends)))
        start = end
    links = [
        (i, j)
        for i, e in zip(a, ends[0])
        for j, f in zip(b, ends[1])
        if e - len(a_bytes[i]) < f and f - len(b_bytes[j]) < e
    ]
    return len(a), len(b), groups, links


def test_alignment_against_all_byte_ranges(spark, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=model)
    a_bytes, b_bytes = token_ids.byte_encoder(ranks)[1], token_ids.piece_encoder(model)[1]
    texts = [t for t in texts if len(t or "") < 1000]
    texts += texts[:50]
    wanted = [plain_alignment(t, a.encode(f" {t}", add_special_tokens=False).ids, b.encode(t or ""), a_bytes, b_bytes) for t in texts]
    assert 300 < sum(w[0] > 0 for w in wanted) < len(texts) - 50
    counts = {}
    for *_, links in wanted:
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    for common in (alignment.COMMON, 0.01):
        alignment.COMMON, before = common, alignment.COMMON
        try:
            found = [tuple(r) for r in alignment.align_tokenizers(docs, ranks, model).collect()]
        finally:
            alignment.COMMON = before
        assert sorted(found) == sorted(
            (
                i // 2, na, nb, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if na else "",
            )
            for i, (na, nb, groups, links) in enumerate(wanted)
        )
    assert alignment.align_tokenizers(docs.limit(0), ranks, model).count() == 0


def test_shared_ends_far_from_the_middle():
    a, b = np.r_[np.arange(2, 400, 2), 400], np.r_[2, np.arange(5, 399, 2), 400]
    at_a, at_b = alignment.shared_ends(a, b, np.array([len(a)]), np.array([len(b)]))
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_clusters(rows, k, rounds):
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    order = sorted(range(len(kept)), key=lambda r: (hashlib.sha256(f"1:{kept[r][0]}".encode()).hexdigest(), kept[r][1]))
    centres = np.array([kept[r][1] for r in order[:k]])
    points = np.array([v for _, v in kept])
    for turn in range(rounds + 1):
        apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < rounds:
            centres = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return own, apart.min(axis=1), centres


@pytest.mark.parametrize("n", [1500, 9, 0])
def test_clusters_against_all_distances(spark, n):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(20, 64))
    points = np.round(middles[rng.integers(0, 20, n)] * 0.2 + rng.normal(size=(n, 64)) * rng.choice([0.01, 0.2], (n, 1)), 2)
    points[: n // 5] = points[:1]  # many copies
    rows = [(i // 2 if i < 10 else i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [1.0] * 63), (9002, [float("nan")] * 64), (9003, [None] * 64), (9004, [float("inf")] * 64), (9005, [1e30] * 64)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroids.cluster_vectors(table).collect()
    assert len(found) == n
    if not n:
        return
    own, apart, centres = plain_clusters(rows, 16, 3)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    wanted = [(i, int(c), int(d), int(apart[own == c].sum()), int(apart.sum()), names[c]) for (i, _), c, d in zip(rows, own, apart)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_bounds_give_the_same_clusters_as_a_fresh_search():
    rng = np.random.default_rng(4)
    points = rng.integers(-6, 7, (3000, 5))
    centres = points[:30].copy()  # with ties and repeated centroids
    centres[7] = centres[3]
    state = centroids.assign(points, centres)
    for _ in range(6):
        new = centres + rng.integers(-1, 2, centres.shape) * (rng.random(len(centres)) < 0.5)[:, None]
        state = centroids.assign(points, new, state, np.sqrt(centroids.squared(new, centres)))
        centres = new
        assert (state[0] == ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
