"""Word-level operators: exact token ids, ranked search and spelling variants against plain versions."""

import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm.rank_encoding import WORDS, RankEncoder, decode_ids, digests, encode_texts, read_ranks
from kestrel.llm.ranked_search import rank_documents
from kestrel.llm.spelling import group_variants, near_pairs, words_of

NAMES = ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(name=NAMES[0]):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(tokens):
    return tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


@pytest.fixture(scope="module", params=NAMES)
def both(request):
    tokens = read_ranks(table(request.param))
    return RankEncoder(tokens), library(tokens)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text("ab", min_size=1), st.text("aeinst", min_size=1), st.text(min_size=1), st.text("éüн的 =-", min_size=1)))
def test_words_merge_as_in_the_library(both, text):
    encoder, known = both
    assert list(encoder[text]) == known._encode_single_piece(text)


def test_a_long_word_takes_linear_time(both):
    encoder, known = both
    word = "".join(random.Random(1).choices("abcdefgh", k=300_000))
    assert known.decode(encoder[word]) == word and word not in encoder
    short = word[:3_000]
    assert list(encoder[short]) == known._encode_single_piece(short)


def test_tokens_that_merging_never_makes():
    # "xab" would need "ab" or "xa", which are no tokens; so it stands only for a whole word.
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"xab", b"xabc", b"aa", b"aaaa"]
    encoder, known = RankEncoder(tokens), library(tokens)
    for word in ("xab", "xabc", "yxabc", "aaaaa", "aaaaaaa", "baaaab"):
        assert list(encoder[word]) == known._encode_single_piece(word), word
    with pytest.raises(ValueError):
        RankEncoder(tokens[1:])


def test_texts_encode_as_in_the_library_and_back(spark, documents):
    rows = [(1, "It's 12,345 naïve  words\n\n\tand <|endoftext|> "), (2, None), (3, ""), (3, "的一是 的"), (None, "no id"), (4, "word " * 50_000), (5, "\x00  \x1c")]
    known = library(read_ranks(table()))
    encoded = encode_texts(documents(rows).withColumnRenamed("extra", "ids"), table())
    assert encoded.columns == ["doc_id", "source", "ids"]
    decoded = decode_ids(encoded, table())
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in decoded.collect())
    assert got == Counter((d, tuple(known.encode_ordinary(t or "")), (t or "").encode()) for d, t in rows)
    assert [r.n_tokens for r in digests(decoded).where("doc_id = 2").collect()] == [0]
    assert encode_texts(documents(rows).limit(0), table()).count() == 0


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(rows, items, k):
    bags = [(math.inf if d is None else d, Counter(terms(t)), len(terms(t))) for d, t in rows if terms(t)]
    total, df = sum(n for *_, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    found = Counter()
    for item, text in set(items):
        scores = []
        for doc, bag, n in bags:
            m = 75 + 25 * n * len(bags) // total
            weigh = lambda t: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t]), doc))
        found.update((item, i, None if d == math.inf else d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1) if s)
    return found


def test_ranked_documents_equal_brute_force(spark, documents, sentences):
    rng = random.Random(2)
    rows = [(i, " ".join(sentences(5 + i % 40))) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(80)] + [(i, rows[7][1] + " Éa 12!") for i in (5000, 4000, None)]
    rows += [(901, None), (902, ""), (903, " .,-"), (904, "ka" * 50_000), rows[3]]
    rng.shuffle(rows)
    items = [(i, " ".join(sentences(12))) for i in range(10)] + [(50, rows[0][1]), (51, "ÉA 12 Éa zz"), (52, None), (53, ""), (53, "kabam"), (53, "kabam"), (None, "Lodor")]
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    for block in (8 << 20, 300):
        got = rank_documents(documents(rows).repartition(5), asked, 20, block)
        assert Counter(tuple(r) for r in got.collect()) == ranked(rows, items, 20)
    assert rank_documents(documents(rows).limit(0), asked).count() == 0
    assert rank_documents(documents(rows), asked.limit(0)).count() == 0


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("aeinxé", k=rng.randrange(5, 8))) for _ in range(500)} | {"z" * 3_000, "z" * 2_999 + "a", "z" * 3_001, "Øøøøø"}
    counted = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    expected = {frozenset((a, b)) for a in words for b in words if a < b and one_apart(a, b)}
    for size in (200_000, 40):
        got = near_pairs(counted, size).collect()
        assert len(got) == len(expected) and {frozenset((r.a, r.b)) for r in got} == expected
        assert all((r.n_a, r.n_b) == (len(r.a), len(r.b)) for r in got)


def test_variants_lead_to_their_roots(spark):
    often = {"letter": 40, "lettes": 20, "lettesx": 9, "lettesxy": 4, "xettesxy": 3, "latter": 40, "lone5": 5, "abcdef": 8, "abcdeg": 7, "rarely": 2, "four": 50}
    rows = [(w, "x") for w, n in often.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, "word string, root string")).collect()}
    assert got == {
        "letter": (None, "letter", 40, 2, None),
        "latter": (None, "latter", 40, 1, None),
        "lettes": ("letter", "letter", 20, 2, 40),
        "lettesx": ("lettes", "letter", 9, 2, 20),
        "lettesxy": ("lettesx", "letter", 4, 2, 9),
        "xettesxy": (None, "xettesxy", 3, 1, None),
        "lone5": (None, "lone5", 5, 0, None),
        "abcdef": (None, "abcdef", 8, 1, None),
        "abcdeg": (None, "abcdeg", 7, 1, None),
    }
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(documents):
    got = words_of(documents([(1, "Don't ÉTÉ naïve_x2 Straße"), (2, None), (3, "")])).collect()
    assert [tuple(r) for r in got] == [(1, w) for w in ("don", "t", "ÉtÉ", "naïve", "x", "straße")]
