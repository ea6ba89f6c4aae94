"""The corpus operators' methods against brute force, exact round trips and the plain libraries."""

import io
import os
import random

import numpy as np
import pytest

from ledgerstack.llm import credentials, language, near_copies, packing, pieces, repeats, token_files, tokens, vectors

ODD_TEXTS = ["", " ", "a  b", "x\n\ny", "\ta b ", "don't  stop", "A\nb c", "ß İ 日本語 x", "<|endoftext|> hi", "w" * 300,
             "x\ty\tz\n\n\nw", "a\u00a0b \t c"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_are_the_tokenizers(name):
    from tokenizers import Tokenizer
    definition = tokens.tokenizer_json(None, name)
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    found = tokens.WordEncoder(definition).encode(ODD_TEXTS)
    assert [x.tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


def test_plan_places_every_piece_and_wastes_little():
    rnd = random.Random(1)
    counts = {}
    for _ in range(5000):
        n = min(1024, int(rnd.expovariate(1 / 300)) + 1)
        counts[n] = counts.get(n, 0) + 1
    placed, sequences = dict.fromkeys(counts, 0), 0
    for times, taken in packing.packing_plan(counts, 1024):
        assert sum(length * n for length, n in taken.items()) <= 1024
        sequences += times
        for length, n in taken.items():
            placed[length] += n * times
    assert placed == counts
    assert sequences <= 1.01 * -(-sum(a * b for a, b in counts.items()) // 1024)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 640, np.uint32)
    words = token_files.pack_ids(ids, bits)
    assert len(words) == 10 * bits and (token_files.unpack_ids(words, bits) == ids).all()


def test_any_range_of_a_token_file_can_be_read():
    rng, out = np.random.default_rng(2), io.BytesIO()
    docs = [rng.integers(0, 50_000, n, np.uint32) for n in (0, 1, 40_000, 5, 20_000)]
    writer = token_files.TokenFileWriter(out, 16)
    writer.add([3, 4, 5], docs[:3])
    writer.add([6, 7], docs[3:])
    writer.finish()
    file, flat = token_files.TokenFile(out), np.concatenate(docs)
    assert file.doc_ids.tolist() == [3, 4, 5, 6, 7] and file.starts[-1] == len(flat)
    for a, b in ((0, 0), (0, 3), (16_383, 16_385), (39_000, 60_006), (0, len(flat))):
        assert (file.ids(a, b) == flat[a:b]).all()


def test_pieces_score_as_well_as_the_librarys_search():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format_of
    vocabulary = pieces.load_vocabulary()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = format_of.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores, strict=True):
        piece.score = piece.score if score is None else score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = pieces.PieceEncoder(vocabulary)
    for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS), strict=True):
        assert encoder.decode(ids) == text
        mine, theirs = ([vocabulary.scores[i] or 0 for i in x] for x in (ids, library.encode(text)))
        assert len(mine) == len(theirs) and abs(sum(mine) - sum(theirs)) < 0.01  # ties may differ


def test_similarity_is_jaccard_for_equal_weights_and_sketches_estimate_it():
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(5000)}" for _ in range(600)]
    other = [w if i % 60 else "changed" for i, w in enumerate(base)]
    text, shingle, weight = near_copies.weighted_shingles([" ".join(base), " ".join(other)])
    a, b = ((shingle[text == i], weight[text == i]) for i in (0, 1))
    exact = len(np.intersect1d(a[0], b[0])) / len(np.union1d(a[0], b[0]))
    assert near_copies.probability_jaccard(a, b) == pytest.approx(exact, abs=0.01)
    x, y = near_copies.sketches([" ".join(base), " ".join(other)])
    assert abs((x == y).mean() - exact) < 0.15


def test_blocks_find_exactly_the_links_of_double_precision():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 16))
    x[150:] = x[:150] + rng.normal(size=(150, 16)) * 0.45
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links, _, label = vectors.compare_blocks(x, x, 0.9, True)
    near = x @ x.T >= 0.9
    assert (links == near.sum(1) - 1).all()
    assert (label[:, None] == label[None, :])[near].all()


def test_a_text_may_hold_any_number_of_languages():
    words = ["abab", "cdcd", "efef", "ghgh", "ijij", "klkl"]  # one made-up language each
    counts = np.stack([np.bincount(language._trigrams([w])[0], minlength=language.CELLS) + 0.01 for w in words], 1)
    model = language.LanguageModel(words, np.log(counts / counts.sum(0)).astype(np.float32))
    texts = [" ".join(words[:k] * 50) for k in range(1, 7)] + ["abab", "7"]
    shares = language.language_mixtures(texts, model)
    assert (shares > 0).sum(1).tolist() == [1, 2, 3, 4, 5, 6, 1, 0]
    assert shares[4, :5] == pytest.approx(0.2, abs=0.01)


def test_guess_costs_and_secrets():
    words = {w: i for i, w in enumerate(credentials.COMMON_WORDS, 1)}
    cheap = ("password2024", "qwertyuiop", "aaaaaaaaaaaa", "P4ssword")
    assert all(credentials.guess_cost(x, words) < credentials.LEAST_GUESSES for x in cheap)
    assert credentials.guess_cost("vK9#xQ2!mZ7p", words) > credentials.LEAST_GUESSES
    text = "é pwd: vK9#xQ2!mZ7p and secret=abc token: 'abcdef1'"  # made-up credentials
    assert credentials.find_secrets(text, words) == [("password", 7, 19), ("assign", 35, 50)]


@pytest.mark.parametrize("text, secret", [  # made-up credentials
    ("aws_secret_access_key = vK9xQ2/mZ7pLw4", "vK9xQ2/mZ7pLw4"), ("db_pwd=vK9#xQ2!mZ7p", "vK9#xQ2!mZ7p"),
    ("DB_PASSWORD=p@ss!vK9xQ2mZ", "p@ss!vK9xQ2mZ"), ("clientSecret: 'vK9# xQ2!mZ'", "vK9# xQ2!mZ"),
    ("password=hunter22$Xk9!vQ", "hunter22$Xk9!vQ"), ("/in?token=abc$Xk9!vQz&next=home", "abc$Xk9!vQz"),
    ("The password is vK9xQ2mZ7p.", "vK9xQ2mZ7p"), ("login: 'correct horse 9!'", "correct horse 9!"), ("pwd is xqjzkvbwpfhgtr", None),
    ("The secret is patience", None), ("The password is mandatory", None), ("Login: yesterday evening", None),
    ("the credentials: Well-known, really", None), ("the compass is northwards", None), ("/in?token=abcdefg1234&next=home", None)])
def test_whole_values_after_longer_names(text, secret):
    words = {w: i for i, w in enumerate(credentials.COMMON_WORDS, 1)}
    found = [text[a:b] for kind, a, b in credentials.find_secrets(text, words) if kind == "password"]
    assert found == [secret] * (secret is not None)


def test_word_memory_forgets_rare_words_and_keeps_ids_right(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    monkeypatch.setattr(tokens, "REMEMBERED_LENGTH", 3)

    def lengths(words):  # a made-up encoder: a word's ids are its length, as often as it is long
        return np.repeat([len(w) for w in words], [len(w) for w in words]).astype(np.uint32), np.array([len(w) for w in words], np.int64)

    memory, rnd = tokens.WordMemory(lengths), np.random.default_rng(1)
    for _ in range(200):
        words = ["ab", "abc", *("x" * n + str(n) for n in rnd.integers(0, 9, 12))]
        words += [str(n) for n in rnd.integers(0, 999, 12)]
        ids, ends = memory.encode(words)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [[len(w)] * len(w) for w in words]
        assert len(memory._known) == len(memory._lengths) <= 70 and max(map(len, memory._known)) <= 3


def _cheapest(value, words):
    """The least cost over all ways to cut ``value`` into spans, each priced alone or as a repeat."""
    import itertools
    import math

    best = math.inf
    for n in range(len(value)):
        for cuts in itertools.combinations(range(1, len(value)), n):
            spans = [value[a:b] for a, b in zip((0, *cuts), (*cuts, len(value)), strict=True)]
            cost = sum(math.log10(words[s] + 1) + math.log10(2) if s in words else math.log10(26) if len(s) == 1 else math.inf for s in spans)
            best = min(best, cost)
    return best


def test_guess_cost_is_that_of_the_cheapest_cut():
    # no dates, walks or repeats here; made-up values
    words = {"sun": 3, "sunset": 900, "set": 40, "unse": 2, "tide": 7}
    for value in ("sunsetide", "xsunsetx", "tidesun", "sunsetsux", "kosuplam"):
        assert credentials.guess_cost(value, words) == pytest.approx(_cheapest(value, words))


def test_learns_frequent_words(spark):
    docs = spark.createDataFrame([("Tide tide and tide, moon moon",), (None,), ("",)], "text string")
    assert credentials.learn_words(docs, 2)[-2:] == ("tide", "moon")
    assert credentials.learn_words(docs.limit(0)) == credentials.COMMON_WORDS


def test_numerals_are_no_letters():
    model = language.LanguageModel(["a", "b"], np.zeros((language.CELLS, 2), np.float32))
    assert language.language_mixtures(["½ ²", "Ⅳ ①", "x"], model).any(1).tolist() == [False, False, True]


def test_equal_strings_have_equal_hashes_anywhere():
    data = np.frombuffer(b"xyz" + b"abcdefgh" * 30 + b"q" + b"abcdefgh" * 30, np.uint8)
    rolling = repeats.RollingHash(data)
    a, b = np.array([3, 4]), np.array([244, 245])
    assert (rolling.of(a, a + 200) == rolling.of(b, b + 200)).all()
    assert rolling.of(a[:1], a[:1] + 200) != rolling.of(a[1:], a[1:] + 200)


def test_secrets_are_replaced_by_their_kind(spark):
    # made-up credentials
    docs = spark.createDataFrame([("a token: 'abcdef1' b pwd=vK9#xQ2!mZ7p",), (None,), ("",), ("plain",)], "text string")
    assert [r[0] for r in docs.select(credentials.without_secrets()("text")).collect()] == ["a [assign]' b pwd=[password]", None, "", "plain"]


def test_portions_of_columns_and_lists_agree(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(tokens, "CHARS_AT_A_TIME", 5)
    texts = ["ab", None, "éé", "c", "", "abcdefgh", None]
    assert list(tokens.portions(texts)) == list(tokens.portions(pa.array(texts))) and not list(tokens.portions(pa.array([], pa.string())))
