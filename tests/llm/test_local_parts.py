"""Parts that need no Spark session, against plain definitions."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from valora.llm import bpe, neighbours, ngram_join, personal_data, repeats, suffixes, token_store
from valora.llm.vocabulary import tokenizer_path


def test_bpe_equals_the_library():
    library, own = Tokenizer.from_file(tokenizer_path()), bpe.vocabulary(tokenizer_path())
    rng = random.Random(5)
    parts = [*"aAbehT'strell 09½Ⅷ²_-.,!\t\n\x1c\x85\xa0　ΣσςİßéÉñ中🙂", "<|endoftext|>", "<|", "'LL", "é", "̈"]
    texts = ["", "ab" * 5000, *("".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(3000))]
    for text, packed in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(packed, "<i4").tolist()
        assert ids == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.choices([1, 2, 3, 250][: rng.randint(1, 4)], k=rng.randint(1, 60)))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 64)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_similar_sets_share_an_index_entry():
    like, rng = ngram_join.Similarity(80, 5), np.random.default_rng(3)
    for _ in range(400):
        size = int(rng.integers(1, 400))
        grams = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        other = np.unique(np.append(rng.permutation(grams)[int(rng.integers(0, max(1, size // 6))) :],
                                    rng.integers(0, 2**63, int(rng.integers(0, max(1, size // 8)))).astype(np.uint64)))
        if like.similar(grams, other):
            assert np.isin(ngram_join.index_entries(grams, like), ngram_join.index_entries(other, like)).any()


def test_fixed_patterns_match_their_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choices("ab.@@-_ 1é", k=rng.randrange(16)))
        assert [m.span() for m in email.finditer(text)] == [s[1:] for s in personal_data.emails(text)]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns as plain expressions, each match checked on its own."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, passes) in checks.items() for m in re.finditer(pattern, text)
            if passes(m[0], re.sub("[^0-9]", "", m[0]))]


def test_fixed_spans_equal_plain_expressions():
    rng, found = random.Random(6), set()
    for _ in range(60000):
        text = "".join(rng.choices(["1", "0", "25", "4111", "11", ".", ".", "-", " ", "+", "(", ")", "a", "@", "é", "٣"],
                                   k=rng.randrange(30)))
        spans = personal_data.fixed_spans(text)
        assert spans == plain_spans(text), text
        found.update(kind for kind, *_ in spans)
    assert found == {"email", "ip", "card", "phone"}
    assert personal_data.fixed_spans("0" * 9000 + "1.2.3.4")[0] == ("ip", 0, 9007)


def test_spans_of_personal_data():
    # Made up for the test: no real person, card or host.
    text = "mail a.b@c.example.com or +1 (202) 555-0100, 4111 1111 1111 1111, 10.0.0.1 not 10.0.0.999"
    assert [text[a:b] for _, a, b in personal_data.fixed_spans(text)] == [
        "a.b@c.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (202) 555-0100"]


def test_bounds_hold_distances():
    rng = np.random.default_rng(4)
    rows, asked = rng.standard_normal((500, 64)), rng.standard_normal((20, 64))
    coder = neighbours.Coder(rows.mean(axis=0))
    low, high = coder.bounds(*coder.encode(rows), asked)
    exact = ((asked[:, None] - rows) ** 2).sum(axis=2)
    assert ((low <= exact) & (exact <= high)).mean() > 0.999


def test_fragments_cover_every_long_string():
    texts = [b"x" * 99, b"ab" * 200, bytes(range(1, 120)) * 3, b""]
    owner, first, last, _ = repeats.fragments(texts)
    covered = {(o, s) for o, a, b in zip(owner.tolist(), first.tolist(), last.tolist()) for s in range(a, b + 1)}
    assert covered == {(i, s) for i, t in enumerate(texts) for s in range(len(t) - repeats.LENGTH + 1)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_long_word_is_merged_like_short_ones():
    own = bpe.vocabulary(tokenizer_path())
    word = "thentheand" * 5
    symbols = [*own.inner[np.frombuffer(word.encode()[:-1], np.uint8)].tolist(), int(own.last[ord(word[-1])])]
    assert own.encode_words([word])[word] == bpe.packed(bpe.merge_pairs(symbols, own.ranks))


def test_serialised_ids_equal_the_library():
    """Capitals, signs, combining marks and reserved names, in texts made up for the test."""
    library = Tokenizer.from_file(tokenizer_path())
    letters = [*"abXYéÉİıßΣσ×ñ'.,<|>_#09中̸̇  \n", "'s", "<|endoftext|>", " word, ", " WORD! "]
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(5000)]
    expected = [np.array([*one.ids, token_store.END_ID], "<u4").tobytes()
                for one in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert token_store.serialise(texts, tokenizer_path()) == expected
