import random

from starkit.llm.piece_counts import PieceAutomaton, count_pieces
from starkit.llm.vocabulary import default_vocabulary


def longest_first(word, pieces):
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_counts_equal_longest_match_first():
    rng = random.Random(9)
    for _ in range(400):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        automaton = PieceAutomaton(pieces)
        for _ in range(15):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(12)))
            assert automaton.count(word) == longest_first(word, pieces)


def test_odd_rows(odd_docs, no_docs):
    found = count_pieces(odd_docs, default_vocabulary())
    assert found.count() == odd_docs.count()
    assert {(r.n_words, r.n_pieces) for r in found.where("id IS NULL OR id IN (1, 2, 3)").collect()} == {(0, 0)}
    assert count_pieces(no_docs, default_vocabulary()).count() == 0
