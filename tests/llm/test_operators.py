"""The corpus operators on small rows: odd texts, round trips and plain recomputation.

All texts, chat turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cancellens.llm import chat, components, hamming, idfiles, jaccard, katz, lexicon, packing, pieces, quality, secrets, storage, syncmers
from cancellens.llm.textbuf import slices

TEXTS = [
    None, "", "   ", "one", "One two three four five six seven.", "one two three four five six seven.",
    "a  b \n\n c\t d ", "École « ça » Straße İstanbul 12345 it's <|endoftext|> x", "the cat " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}", "en") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_ids_equal_the_tokenizers_library():
    for name, encode in ((pieces.WORD_TOKENIZER, pieces.word_ids), (pieces.BYTE_TOKENIZER, pieces.byte_level_ids)):
        coder = pieces.encoder(pieces.tokenizer_text(name))
        for part in slices(pa.array(TEXTS), 64):
            ids, size = encode(part, coder)
            for row, own in zip(part.rows, np.split(ids, np.cumsum(size)[:-1]), strict=True):
                assert own.tolist() == coder.whole(TEXTS[row] or "").tolist()


def test_a_very_long_word_encodes_quickly():
    word = "".join(map(chr, np.random.default_rng(8).integers(97, 123, 400_000)))
    for name, encode in ((pieces.WORD_TOKENIZER, pieces.word_ids), (pieces.BYTE_TOKENIZER, pieces.byte_level_ids)):
        coder = pieces.encoder(pieces.tokenizer_text(name))
        (part,) = slices(pa.array([f"a {word} b"]))
        started = time.monotonic()
        ids, _ = encode(part, coder)
        assert time.monotonic() - started < 5
        assert ids.tolist() == coder.whole(f"a {word} b").tolist()


def test_lexicon_encoding_round_trip(docs, none):
    definition = pieces.tokenizer_text(pieces.WORD_TOKENIZER)
    tokenizer = pieces.encoder(definition).tokenizer
    for row in lexicon.encode_and_decode(docs, definition, lexicon_words=2).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert lexicon.encoding_digests(none, definition).count() == 0


def test_lexicon_counts_words_that_are_rare_in_every_slice(spark):
    rows = [("even " * 7 + f"once{i}",) for i in range(4)] + [("heap " * 9,)]
    texts = spark.createDataFrame(rows, "text string").repartition(5)
    assert lexicon.frequent_words(texts, 1) == [b"even"]
    assert lexicon.frequent_words(texts, 9) == [b"even", b"heap", *(b"once%d" % i for i in range(4))]


def test_transducer_numbers_words_in_order():
    entries = [(word, np.array([place, place])) for place, word in enumerate([b"nation", b"nations", b"ration", b"rations"])]
    built = lexicon.Transducer(lexicon.Transducer.compile(entries))
    data = np.frombuffer(b"rationsnationx", np.uint8)
    begin, end = np.array([0, 0, 7, 7, 3]), np.array([7, 6, 13, 14, 3])
    assert built.find(data, begin, end).tolist() == [3, 2, 0, -1, -1]


def test_packing_places_every_id_once(docs, none):
    definition = pieces.tokenizer_text(pieces.WORD_TOKENIZER)
    rows = packing.pack(docs, definition, capacity=256).collect()
    coder = pieces.encoder(definition)
    for doc_id, text in enumerate(TEXTS):
        ids, at = np.append(coder.whole(text or ""), np.uint32(2)), 0
        for row in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        size = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == size
            size += row.length
        assert size.bit_count() == 1 and size <= 256
    assert packing.pack(none, definition).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    keys = packing.hilbert_keys(grid, bits=4)
    path = grid[np.argsort(keys)]
    assert sorted(keys) == list(range(256)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("size", [1, 4096, 4097, 20000])
def test_coded_blocks_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50000).astype(np.uint32)
    assert (idfiles.expand(idfiles.compress(ids), size) == ids).all()


def test_any_number_of_distinct_ids():
    ids = np.random.default_rng(1).permutation(300_000).astype(np.uint32) * 7
    assert (idfiles.expand(idfiles.compress(ids), len(ids)) == ids).all()


def test_damaged_blocks_are_found():
    ids = np.arange(9000, dtype=np.uint32) % 700
    parts = idfiles.compress(ids)
    parts["payload"] = parts["payload"].copy()
    parts["payload"][0] ^= 1 << 30  # deliberately corrupted
    with pytest.raises(ValueError):
        idfiles.expand(parts, len(ids))


def test_chat_text_with_marks_reads_back(spark):
    said = ["\\b <user>\n </turn>\n <and> \\l", None, ""]
    rows = [(1, 2, "assistant", said[0]), (1, 1, "user", said[0]), (1, 3, "assistant", "b"), (1, 4, None, None), (2, None, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digest_formatted(chat.format_conversations(turns)).collect()}
    lines = f"user\n{said[0]}\nassistant\n{said[0]}\nassistant\nb\n\n\n"
    assert found[1].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((said[0] + "b").encode()).hexdigest()
    assert (found[1].n_turns, found[2].n_turns, found[2].loss_chars) == (4, 1, 0)


def test_a_very_long_conversation_formats_in_linear_time(spark):
    turns = spark.range(40_000).selectExpr(
        "0L AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role", "concat('é', id) AS text"
    )
    started = time.monotonic()
    (found,) = chat.digest_formatted(chat.format_conversations(turns)).collect()
    assert time.monotonic() - started < 15
    said = "".join(f"é{i}" for i in range(40_000) if i % 3)
    assert (found.n_turns, found.loss_chars) == (40_000, len(said))
    assert found.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def plain_secrets(texts: dict[int, str], example: int) -> dict[int, list[tuple]]:
    """(start, kind, end) of every secret, each document having an owner of its own."""
    base, holders, labeled = {}, {}, set()
    for i, text in texts.items():
        base[i] = [
            (m.start(), kind, m.end(), m[group].rstrip(".")) for kind, (pattern, group, least) in secrets.KINDS.items()
            for m in re.finditer(pattern, text) if len(m[group]) >= least
        ]
        labeled |= {value for _, kind, _, value in base[i] if kind == "assign"}
        words = [m[0].strip(".") for m in re.finditer(r"[A-Za-z0-9+/_.=-]+", text)]
        for value in {*words, *(own[3] for own in base[i])}:
            holders.setdefault(value, set()).add(i)
    for i, text in texts.items():
        for m in re.finditer(r"[A-Za-z0-9+/_.=-]+", text):
            word = m[0].rstrip(".")
            mixed = re.search("[0-9]", word) and re.search("[A-Za-z]", word)
            if mixed and len(word) >= 6 and word in labeled and len(holders[word]) < example:
                if all(not own[0] <= m.start() < own[2] for own in base[i]):
                    base[i].append((m.start(), "bare", m.start() + len(word), word))
    kinds = [*secrets.KINDS, "bare"]
    return {i: [own[:3] for own in sorted(found, key=lambda f: (f[0], kinds.index(f[1])))] for i, found in base.items()}


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials, with and without labels.
    texts = dict(enumerate([
        "login with hunter42x. or hunter42x, not hunter42xy", "Password: hunter42x.", "token=only1here only1here",
        "api_key = 'plainword' é", "the plainword is no secret", "secret: shared99 shared99", "shared99", "x shared99",
        "0123456789abcdef01234567 then token: 0123456789abcdef01234567", "0123456789abcdef01234567", "", "é hunter42x",
    ]))
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in texts.items()], "doc_id long, text string, source string")
    for example in (2, 3, 9):
        found = secrets.find_secrets(docs, F.col("source"), F.col("source"), example).collect()
        assert {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in found} == plain_secrets(texts, example)


def test_copied_secrets_are_told_from_live_ones(spark, none):
    key = "AKIA" + "Q7" * 8
    texts = [f"é password = {key}", f"x {key}", f"y {key}", "token: abcdef1", "secret=token: abcdefgh", None]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert found[0] == [("assign", 2, 33, False), ("access", 13, 33, False)]
    assert found[3] == [("assign", 0, 14, True)] and found[4] == found[5] == []
    assert re.fullmatch(secrets.KINDS["access"][0], key)
    assert secrets.find_secrets(none, F.col("source"), F.col("source")).count() == 0


def test_similar_documents_match_brute_force(spark, none):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[:n] + [f"x{n % 4}"] + words[n + 1 :]) for n in range(0, 40, 3)] + ["", None, "a b", "A  b", " ".join(words), "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} - {()})
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = jaccard.similar_documents(docs, size=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(none).count() == 0


def test_texts_that_share_a_passage_are_not_paired_for_it(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [(n, " ".join(f"own{n}x{i}" for i in range(60)) + " " + passage) for n in range(7)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    described = jaccard.describe(docs, 3, 90, jaccard.frequency_ranks(docs, 3))
    assert described.where("size(prefix) > 0").count() == 7
    assert jaccard.shared_prefixes(described).count() == 0


def changed_copies(changes: list[int]) -> list[tuple[int, str]]:
    """Copies of one text of 400 words, the n-th with so many words of its own at random places."""
    rng, texts = np.random.default_rng(5), []
    for n, count in enumerate(changes):
        words = [f"w{i}" for i in range(400)]
        for place in rng.choice(79, count, replace=False):
            words[5 * place + 4] = f"own{n}x{place}"
        texts.append((n, " ".join(words)))
    return texts


def test_copies_with_too_many_changes_are_not_paired_with_all_others(spark):
    docs = spark.createDataFrame(changed_copies([0, *range(1, 4), *[9] * 16]), "doc_id long, text string")
    described = jaccard.describe(docs, 5, 80, jaccard.frequency_ranks(docs, 5))
    apart = described.select("group", F.col("doc_id").alias("low"), F.col("doc_id").alias("high"))
    pairs = jaccard._remaining_pairs(jaccard.shared_prefixes(described), apart, 80)
    number = {r.group: r.doc_id for r in described.collect()}
    found = {tuple(sorted((number[r.a], number[r.b]))) for r in pairs.collect()}
    assert found == {(a, b) for b in range(4) for a in range(b)}


def test_links_among_changed_copies_match_brute_force(spark):
    texts = changed_copies([0, 1, 3, 4, 5, 6, 7, 8, 8, 9, 9, 10, 12])[3:]
    sets = {n: {tuple(text.split()[i : i + 5]) for i in range(396)} for n, text in texts}
    label = {n: n for n in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = jaccard.similar_documents(spark.createDataFrame(texts, "doc_id long, text string"), size=5, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == label


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 51: 50}


def test_nearest_codes_match_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(120, 32))
    vectors[100:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0])]
    codes = hamming.binary_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = codes.where("vec_id in (0, 7)").withColumnRenamed("vec_id", "query_id")
    found = hamming.nearest_codes(codes, queries, k=5).collect()
    bits = vectors > vectors.mean(0)
    for query in (0, 7):
        apart = (bits != bits[query]).sum(1)
        want = [(int(i), int(apart[i])) for i in np.lexsort((np.arange(120), apart))[:5]]
        assert [(r.vec_id, r.distance) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == want


def test_discriminant_separates_held_out_texts(spark, none):
    def text(i: int) -> str:
        own = " ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30 + i % 9))
        return own.upper().replace(" ", "!! ") if i % 3 == 0 else own + "."

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(5000, None)], "doc_id long, label int")
    rows = [r for r in quality.classify(docs, labels).collect() if r.doc_id < 300]
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in rows if r.held_out)
    assert quality.classify(none, labels).count() == 0
    assert {r.score for r in quality.classify(docs, labels.limit(0)).collect()} == {0.5}


def test_anchors_do_not_depend_on_their_surroundings():
    passage = "".join(chr(97 + (k * k * 31 + k) % 26) for k in range(400))
    found = []
    for text in (passage, "something before " + passage):
        (part,) = slices(pa.array([text]))
        _, position, value = syncmers.anchors(part)
        found.append({(int(p) - len(text) + len(passage), int(v)) for p, v in zip(position, value, strict=True)})
    assert found[0] <= found[1] and len(found[0]) > 20


def test_likeness_sees_every_passage_in_its_order(spark):
    random = np.random.default_rng(3)
    text = " ".join("".join(chr(97 + c) for c in random.integers(0, 26, 6)) for _ in range(6000))
    half = len(text) // 2
    changed = text[:half] + " ".join(["changed"] * 50) + text[half + 400 :]
    rows = [(0, text, text), (1, text, changed), (2, text, text[half:] + text[:half]), (3, text, text[::-1] + text[half : half + 400]), (4, None, ""), (5, text, "")]
    frame = spark.createDataFrame(rows, "id long, a string, b string")
    found = {r.id: r for r in syncmers.fingerprint_columns(frame, "id", {"a": "x", "b": "y"}, {"alike": ("a", "b")}).collect()}
    assert found[1].x != found[1].y and 0.97 < found[1].alike < 1
    assert 0.3 < found[2].alike < 0.35 and 0 < found[3].alike < 0.01
    assert [found[i].alike for i in (0, 4, 5)] == [1, 1, 0]
    (part,) = slices(pa.array([text]))
    _, position, value = syncmers.anchors(part)
    assert found[0].x == "".join(f"{p:08x}{v >> 32:08x}" for p, v in zip(position.tolist(), value.tolist(), strict=True))


def test_long_texts_with_swapped_halves_compare_quickly():
    random = np.random.default_rng(4)
    text = random.integers(0, 1 << 30, 350_000)  # as many anchors as a text of 2 MB has
    started = time.monotonic()
    assert 175_000 <= syncmers.matched_in_order(text, np.roll(text, 175_000)) < 175_100
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("few", [0, 100])
def test_matching_in_order_equals_the_plain_table(few, monkeypatch):
    monkeypatch.setattr(syncmers, "_FEW_PAIRS", few)
    random = np.random.default_rng(5)
    for size in (0, 1, 7, 40, 90):
        one, other = random.integers(0, 9, size), random.integers(2, 12, 60)
        best = np.zeros((size + 1, 61), int)
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                best[i + 1, j + 1] = best[i, j] + 1 if a == b else max(best[i, j + 1], best[i + 1, j])
        assert syncmers.matched_in_order(one, other) == best[-1, -1]


def katz_by_hand(texts: list[str], order: int):
    """p(word, context) of a plain backoff model; ``None`` is the end token, "?" the unknown word."""
    rows = [[None] * (order - 1) + text.split() + [None] for text in texts]
    counts = [Counter(tuple(row[i - n + 1 : i + 1]) for row in rows for i in range(order - 1, len(row))) for n in range(1, order + 1)]
    kept = [katz.discounts(Counter(own.values())) for own in counts]
    left = lambda n, gram: counts[n][gram] * (kept[n][counts[n][gram]] if counts[n][gram] <= katz.RELIABLE else 1)
    total = counts[0].total()
    unknown = min(max(total - sum(left(0, g) for g in counts[0]), 1) / total, 0.5)

    def p(word, context=()):
        n = len(context)
        if not n:
            return left(0, (word,)) * (1 - unknown) / sum(left(0, g) for g in counts[0]) if counts[0][word,] else unknown
        seen = [g for g in counts[n] if g[:-1] == context]
        if not seen:
            return p(word, context[1:])
        size = sum(counts[n][g] for g in seen)
        free = 1 - sum(left(n, g) for g in seen) / size
        if free <= 1e-9:
            return 0.99 * left(n, (*context, word)) / size + 0.01 * p(word, context[1:])
        if (*context, word) in seen:
            return left(n, (*context, word)) / size
        return p(word, context[1:]) * free / (1 - sum(p(g[-1], context[1:]) for g in seen))

    return p, [g[0] for g in counts[0]]


def test_language_model_is_the_same_in_rounds_and_with_frequent_contexts(spark, monkeypatch):
    texts = [" ".join(f"w{(i * k * k + k) % (3 + i % 7)}" for k in range(30)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scores = lambda: {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in katz.score_texts(docs, F.col("doc_id") % 4 > 0).collect()}
    want = scores()
    for name, value in (("FREQUENT", 9), ("_ROUND_TOKENS", 500), ("_LEAST_TOKENS", 100)):
        monkeypatch.setattr(katz, name, value)
    found = scores()
    assert found.keys() == want.keys() and all(found[i] == pytest.approx(want[i]) for i in want)


def test_passing_tables_are_removed_after_use(spark):
    shuffled = lambda: spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    with storage.stored_meanwhile(shuffled(), "passing") as table:
        (folder,) = {os.path.dirname(file.removeprefix("file://")) for file in table.inputFiles()}
        assert table.count() == 7 and os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert storage.stored(shuffled(), "kept").count() == 7


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_is_normalised_and_knows_the_ngrams_of_every_word(spark, order):
    trained = ["a b c d a b c e", "a b d", "b c d a", "c", "f g " * 9, "f g h"]
    other = ["a b c d", "c e a b x", "", "f g f h y y", "b d a"]
    p, known = katz_by_hand(trained, order)
    for context in [("a", "b"), ("f", "g"), ("g", "f"), (None, None), ("c", "x")]:
        assert sum(p(word, context[: order - 1]) for word in [*known, "?"]) == pytest.approx(1)
    texts = spark.createDataFrame(list(enumerate(trained + other)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in katz.score_texts(texts, F.col("doc_id") < len(trained), order).collect()}
    for doc_id, text in enumerate(trained + other):
        row = [None] * (order - 1) + [w if w in known else "?" for w in text.split()] + [None]
        want = sum(np.log10(p(row[i], tuple(row[i - order + 1 : i]))) for i in range(order - 1, len(row)))
        assert found[doc_id] == pytest.approx(want)


def test_language_model_scores_odd_texts(docs, none):
    rows = katz.score_texts(docs, F.lit(True)).collect()
    assert len(rows) == len(TEXTS) and all(np.isfinite([r.base_score, r.score]).all() and r.n_known == r.n_tokens for r in rows)
    assert katz.score_texts(none, F.lit(True)).count() == 0
