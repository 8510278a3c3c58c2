import random

import numpy as np

from starkit.llm.packing import best_fit_decreasing, bins_needed, pack_documents, pack_pieces, tokenized_pieces
from starkit.llm.vocabulary import default_vocabulary, load_encoding, read_vocabulary
from tokenizers import Tokenizer


def fewest_bins(lengths, capacity):
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + rest[0] <= capacity and bins[i] not in bins[:i]:
                place(rest[1:], [*bins[:i], bins[i] + rest[0], *bins[i + 1:]])
        place(rest[1:], [*bins, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bound_never_exceeds_the_fewest_bins():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.randint(5, 24)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins, _ = best_fit_decreasing(lengths, capacity)
        assert bins_needed(lengths, capacity) <= fewest_bins(lengths.tolist(), capacity) <= bins.max() + 1


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    slow = Tokenizer.from_file(default_vocabulary())
    fast = load_encoding(read_vocabulary(default_vocabulary()))
    for text in ("It's  a\ttest\n\n 12½ £9", "<|endoftext|> x", "漢字 и é́ 👩‍👩‍👧   ", " " * 50, "don'T WE'LL 'd"):
        assert fast.encode(text, allowed_special="all") == slow.encode(text, add_special_tokens=False).ids


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_return_the_text_and_fill_sequences(spark):
    # Made-up text, long enough to be cut.
    docs = spark.createDataFrame([(1, "a few words " * 60), (2, "short"), (3, None), (4, "é " * 31)], "doc_id long, text string")
    pieces = tokenized_pieces(docs, default_vocabulary(), length=64, with_ids=True)
    encoding = load_encoding(read_vocabulary(default_vocabulary()))
    for doc, text in docs.collect():
        own = sorted(pieces.where(f"doc_id = {doc}").collect(), key=lambda r: r.piece)
        ids = [i for r in own for i in r.ids]
        assert encoding.decode(ids[:-1]) == (text or "") and ids[-1] == 0
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    packed = pack_pieces(pieces.drop("ids"), capacity=64, part_rows=2).collect()
    assert len(packed) == pieces.count()
    check_places(packed, 64)


def test_many_partitions_stay_near_the_bound(spark):
    pieces = spark.range(6000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1 + id * 7919 % 2047 AS length",
                                          "id AS ids_crc32")
    used = check_places(pack_pieces(pieces, part_rows=2000).collect(), 2048)
    assert used <= 1.02 * bins_needed(np.array([r.length for r in pieces.collect()]), 2048)


def test_odd_rows(odd_docs, no_docs):
    rows = pack_documents(odd_docs).collect()
    assert sum(r.piece == 0 for r in rows) == odd_docs.count()
    check_places(rows, 2048)
    assert pack_documents(no_docs).count() == 0
