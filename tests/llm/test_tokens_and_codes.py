"""Token ids, token alignment and vector codes against plain versions. All texts and vectors are made up."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickrank.llm import chunk_tokens, token_alignment, vector_codes
from clickrank.llm.packing import vocabulary_path

WORDS = "hello world The it's Don't 12,345 x<|endoftext|>y Straße naïve été 中文字 \U0001f600\U0001f3fd -- '' ''s ... supercalifragilistic a b   ﬁ İI Σας".split(" ")
ODD = [None, "", " ", "  \n\t ", "x" * 30_000, "a b " * 20_000, " " * 3_000 + "z", "▁", "a ▁b", "\x00 a", "<|endoftext|>", "same", "same", "中文" * 2_000]


def texts():
    """Odd texts, and texts that share long passages."""
    rnd = random.Random(4)
    shared = [" ".join(rnd.choices(WORDS, k=600)) for _ in range(3)]
    out = list(ODD)
    for _ in range(20):
        own = [rnd.choice(shared), *(rnd.choice(["\n", " ", "  "]).join(rnd.choices(WORDS, k=rnd.randint(1, 400))) for _ in range(2))]
        rnd.shuffle(own)
        out.append(rnd.choice([" ", "", "\n\n"]).join(own))
    return out


def stored_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def tokenizer_file(name):
    return os.path.join(os.path.dirname(vocabulary_path()), name)


def test_documents_get_the_ids_of_their_whole_texts(spark, tmp_path):
    docs = list(enumerate(texts())) + [(None, "no id"), (5, "same id")]
    folder = stored_table(spark, tmp_path, "documents", [(*d, "extra", "extra") for d in docs], "doc_id long, text string, ids string, id string")
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = []
    for id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False).encode())))
    got = [tuple(r) for r in chunk_tokens.document_token_digests(spark, folder).collect()]
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_are_encoded_once_and_joined_exactly(name):
    import pyarrow as pa

    with open(tokenizer_file(name), encoding="utf-8") as file:
        tokens = chunk_tokens.ChunkTokens(file.read())
    rows = texts()
    assert [own.tolist() for own in tokens.texts(pa.array(rows))] == [tokens.tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows]
    before = tokens.encoded
    passage = max(rows[len(ODD) :], key=len)
    tokens.texts(pa.array([f"New start. {passage}", passage]))
    assert tokens.encoded - before <= 3 and len(tokens.known) > 20


def test_joins_that_never_agree_are_encoded_whole():
    """A tokenizer that merges across words leaves no place where texts may be joined."""
    import pyarrow as pa
    from tokenizers.models import BPE

    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a ": 3, "a a a a ": 4}
    tokenizer = Tokenizer(BPE(vocabulary, [("a", " "), ("a ", "a "), ("a a ", "a a ")]))
    text = "a " * 5_001
    tokens = chunk_tokens.ChunkTokens(tokenizer.to_str())
    cuts = chunk_tokens.content_cuts
    try:
        chunk_tokens.content_cuts = lambda data: np.arange(1_001, len(data), 1_001)
        assert [own.tolist() for own in tokens.texts(pa.array([text]))] == [tokenizer.encode(text).ids]
    finally:
        chunk_tokens.content_cuts = cuts


def plain_alignment(text, a_tokens, b_tokens):
    """Groups of (a ids, b ids) between the bytes where a token of both ends."""
    groups, a_end, b_end, a, b = [], 0, 0, [], []
    a_left, b_left = list(a_tokens), list(b_tokens)
    while a_left or b_left:
        if a_end <= b_end and a_left:
            id, size = a_left.pop(0)
            a.append(id)
            a_end += size
        else:
            id, size = b_left.pop(0)
            b.append(id)
            b_end += size
        if a_end == b_end:
            groups.append((a, b))
            a, b = [], []
    return groups


def plain_alignments(docs):
    byte = Tokenizer.from_file(tokenizer_file(token_alignment.BYTE_VOCABULARY))
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(token_alignment.PIECE_MODEL))
    found, counts = [], Counter()
    for id, text in docs:
        groups = []
        if text:
            a = byte.encode(" " + text, add_special_tokens=False).ids
            b = piece.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if piece.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, piece.id_to_piece(b))]
            if b"".join(pieces) == (" " + text).encode():
                groups = plain_alignment(text, [(i, len(byte.id_to_token(i))) for i in a], [(i, len(p)) for i, p in zip(b, pieces)])
        links = Counter()
        for x, y in groups:
            for i, n in Counter(x).items():
                for j, m in Counter(y).items():
                    links[i, j] += n * m
        counts.update(links.keys())
        found.append((id, groups, links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for id, groups, links in found:
        digest = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()), sha(digest.encode()) if groups else "",
            sum(n for (i, j), n in links.items() if counts[i, j] == best[i]), sum(n * counts[p] for p, n in links.items()),
        )


@pytest.mark.parametrize("max_pairs", [token_alignment.MAX_PAIRS, 100])
def test_alignment(spark, max_pairs):
    docs = [(i, t if t is None else t[:6_000]) for i, t in enumerate(texts())] + [(3, "same id"), (None, "no id")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, id int, n_best int")
    got = token_alignment.weigh_links(table, *map(tokenizer_file, (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL)), max_pairs=max_pairs)
    assert Counter(tuple(r) for r in got.collect()) == Counter(plain_alignments(docs))


def test_aligned_groups_hold_all_tokens(spark):
    docs = [(1, "An unbelievable   story\nit's 12345!"), (2, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    first, second = sorted(token_alignment.align(table, *map(tokenizer_file, (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL))).collect())
    assert (sum(first.a_sizes), sum(first.b_sizes)) == (len(first.a_ids), len(first.b_ids)) and min(first.a_sizes + first.b_sizes) > 0
    assert (second.a_ids, second.b_sizes) == ([], [])


def test_galloping_finds_what_a_plain_search_finds():
    rnd = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.unique(rnd.integers(0, rnd.integers(1, 500), rnd.integers(0, 300))) for _ in range(2))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def plain_codes(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(x * scale) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    dims = len(kept[0][1])
    kept = [k for k in kept if len(k[1]) == dims]
    cuts = [dims * p // parts for p in range(parts + 1)]
    own = [[v[a:b] for _, v in kept] for a, b in zip(cuts, cuts[1:])]
    books = [[list(v) for v in vectors[:entries]] for vectors in own]

    def near(v, book):
        return min((sum((x - y) ** 2 for x, y in zip(v, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for vectors, book in zip(own, books):
            members = defaultdict(list)
            for v in vectors:
                members[near(v, book)[1]].append(v)
            for k, held in members.items():
                book[k] = [sum(c) // len(held) for c in zip(*held)]
    found = [[near(v, book) for v in vectors] for vectors, book in zip(own, books)]
    return books, [(id, [f[n][1] for f in found], sum(f[n][0] for f in found)) for n, (id, _) in enumerate(kept)]


@pytest.mark.parametrize("dims, size", [(8, 1.0), (10, 1.0), (3, 60_000.0)])
def test_vector_codes(spark, dims, size):
    rnd = np.random.default_rng(6)
    vectors = [(rnd.standard_normal(dims) * size).clip(-2 * size, 2 * size).tolist() for _ in range(120)]
    vectors += [vectors[0]] * 30 + [None, [], [None] * dims, [float("nan")] * dims, [1.0] * (dims + 1), [0.0] * dims]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(7, vectors[9])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, codes string, found string")
    books = vector_codes.train(table, entries=16)
    expected_books, expected = plain_codes(rows, 4, 16, 4, 1024)
    assert [b.tolist() for b in books] == expected_books
    got = vector_codes.encode(table, books)
    assert got.columns == ["vec_id", "embedding", "found", "codes", "error"]
    assert sorted((r.vec_id, r.codes, r.error) for r in got.collect()) == sorted(expected)


def test_stored_embeddings_are_coded(spark, tmp_path):
    rnd = np.random.default_rng(8)
    rows = [(i, rnd.standard_normal(8).tolist(), [None, "a", "b"][i % 3]) for i in range(300)] + [(400, None, "a")]
    got = vector_codes.coded_embeddings(spark, stored_table(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>, label string")).collect()
    single = [(i, v and np.array(v, np.float32).astype(float).tolist()) for i, v, _ in rows]
    books, expected = plain_codes(single, 4, 256, 4, 1024)
    labels = defaultdict(int)
    for id, _, error in expected:
        labels[rows[id][2]] += error
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry).encode())
    assert sorted(tuple(r) for r in got) == [(i, "".join(f"{c:02x}" for c in codes), e, labels[rows[i][2]], digest) for i, codes, e in expected]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = [tokenizer_file(n) for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL)]
    assert chunk_tokens.decode(chunk_tokens.encode(none, vocabulary_path()), vocabulary_path()).collect() == []
    assert token_alignment.align(none, *files).collect() == token_alignment.weigh_links(none, *files).collect() == []
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.train(vectors) == [] and vector_codes.encode(vectors, []).collect() == []
