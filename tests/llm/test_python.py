"""Operators with Python code in their tasks, against brute force, round trips and held-out rows."""

from __future__ import annotations

import json
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from usagemart.llm import language, packing, simhash, token_files, toxicity
from usagemart.llm.encode import Encoder, tokenizer_spec
from usagemart.llm.lexicon import FuzzyLexicon, allowed_edits


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(tokenizer_spec())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoder_gives_the_ids_of_the_whole_text(plain_ids, odd_texts):
    rng, encoder = random.Random(1), Encoder(tokenizer_spec(), kept_pieces=50)
    letters = " \n\t  'sab1.é<|endoftext|> 　"
    texts = [*odd_texts, *("".join(rng.choice(letters) for _ in range(rng.randint(0, 14))) for _ in range(5000))]
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at:at + 100], encoder.encode(texts[at:at + 100])):
            assert np.frombuffer(ids, dtype="<u4").tolist() == plain_ids(text)
    assert 50256 in plain_ids("a <|endoftext|> b")
    (kept_text,) = Encoder(tokenizer_spec(), plain_specials=True).encode(["a <|endoftext|> b"])
    assert 50256 not in np.frombuffer(kept_text, dtype="<u4")


def test_encoder_cuts_only_where_the_tokenizer_does(plain_ids):
    """Made-up texts of words, numbers, marks and white space of all kinds in any order."""
    rng, encoder = random.Random(2), Encoder(tokenizer_spec())
    bits = ["red", "été", "don't", "'sab", "数据", "½", "7", "_", ".", ",\n", ")", "”", " ", " ", " ", "  ", "\n", "\r\n", "\t",
            "\0", "\x1c", "\x85", "\u3000", "|>", "<|endoftext|>", "\u0301", "\u1c89"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 9))) for _ in range(20_000)]
    letters = "".join(c for c in map(chr, range(0x110000)) if c.isalpha())
    for text, ids in zip([*texts, letters], encoder.encode([*texts, letters])):
        assert np.frombuffer(ids, dtype="<u4").tolist() == plain_ids(text), repr(text[:100])


def test_encoder_of_other_tokenizers():
    """Tokenizers that part texts differently are not taken for the plain kind."""
    texts = ["Red (green), blue.\n\nred", "red", "  a.b\nc", ""]
    plain = json.loads(tokenizer_spec())
    words = {"type": "Split", "pattern": {"Regex": r"[^\p{L}\s]?\p{L}+| ?[^\s\p{L}]+\n*|\s+(?!\S)|\s+"}, "behavior": "Isolated", "invert": False}
    for changed in ({"pre_tokenizer": plain["pre_tokenizer"] | {"add_prefix_space": True}}, {"normalizer": {"type": "Lowercase"}},
                    {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [words, plain["pre_tokenizer"] | {"use_regex": False}]}},
                    {"model": plain["model"] | {"ignore_merges": True}}):
        spec = json.dumps(plain | changed)
        tokenizer = Tokenizer.from_str(spec)
        for text, ids in zip(texts, Encoder(spec).encode(texts)):
            assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_merges_new_words_without_looking_for_them_again(monkeypatch):
    encoder, handed = Encoder(tokenizer_spec()), []
    whole = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: handed.extend(texts) or whole(texts))
    encoder.encode(["Green apples, ripe pâtés.\nBlue plums.", "apples  and plums"])
    assert sorted(handed) == [" ", ",", ".", ".\n"]


def test_token_files_round_trip(spark, documents, odd_texts, plain_ids, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(odd_texts).repartition(4), path, rows_per_page=2)
    start = 0
    rows = {r.doc_id: r for r in token_files.with_checksum(token_files.read_tokens(spark, path)).collect()}
    for i, text in enumerate(odd_texts):
        ids = [*plain_ids(text), 2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    order = [r.doc_id for f in sorted((tmp_path / "tokens").glob("part-*")) for r in spark.read.parquet(str(f)).collect()]
    assert order == sorted(order)
    some = token_files.read_tokens(spark, path, first=3, last=5).orderBy("doc_id").collect()
    assert [(r.doc_id, r.token_ids) for r in some] == [(i, [*plain_ids(odd_texts[i]), 2]) for i in (3, 4, 5)]
    column = pq.ParquetFile(next((tmp_path / "tokens").glob("part-*"))).metadata.row_group(0).column(4)
    assert column.has_offset_index and any("DICTIONARY" in e for e in column.encodings)
    assert "token_ids" not in token_files.read_counts(spark, path).columns


def test_token_files_of_no_documents(spark, documents, tmp_path):
    token_files.write_token_files(documents([]), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 40, 3000])
def test_packing_places_each_token_once(n):
    lengths = np.maximum(1, np.random.default_rng(n).lognormal(6, 1.2, n).astype(int))
    pieces = packing.pack_lengths(lengths, 1024)
    filled = {}
    for doc, start, length, sequence, offset in sorted(pieces.tolist(), key=lambda p: (p[3], p[4])):
        assert length > 0 and offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert all(v <= 1024 for v in filled.values())
    at = [0] * n
    for doc, start, length, *_ in sorted(pieces.tolist()):
        assert start == at[doc]
        at[doc] += length
    assert at == lengths.tolist()
    if n >= 40:
        assert 1024 * len(filled) - lengths.sum() < max(1024, 0.02 * lengths.sum())


def test_least_squares_against_enumeration():
    rng = np.random.default_rng(2)
    for _ in range(30):
        a, b = rng.random((6, 4)), rng.normal(size=6)
        x = packing.nonnegative_least_squares(a, b)
        grid = [np.zeros(4)]
        for mask in range(1, 16):
            free = [k for k in range(4) if mask >> k & 1]
            z = np.zeros(4)
            z[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (z >= 0).all():
                grid.append(z)
        assert np.linalg.norm(a @ x - b) == pytest.approx(min(np.linalg.norm(a @ z - b) for z in grid), abs=1e-6)


def test_packed_pieces_hold_the_ids(documents, odd_texts, plain_ids):
    rows = packing.pack(documents(odd_texts), block_tokens=20_000).collect()
    for i, text in enumerate(odd_texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [*plain_ids(text), 0]
        assert [x for r in mine for x in r.token_ids] == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == crc(r.token_ids) and r.length == len(r.token_ids) for r in mine)
    places = [(r.sequence_id, r.offset) for r in rows]
    assert len(set(places)) == len(places)
    assert packing.pack(documents([])).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    for text in [t for t in odd_texts if len(t or "") < 10_000]:
        assert simhash.fingerprint(text) == _fingerprint(text)


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(20)]
    items = list({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (2**64 - 1) for c in centres for _ in range(30)})
    tree = simhash.BKTree()
    for x in items:
        tree.add(x)
    for x in items:
        assert sorted(tree.within(x, 2)) == sorted(y for y in items if (x ^ y).bit_count() <= 2)


@pytest.mark.parametrize("shard_size", [4096, 8])
def test_links_connect_what_brute_force_connects(spark, shard_size):
    rng = random.Random(6)
    items = set()
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 30])):
            items.add(x)
            x ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
    items = sorted(items)
    component = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if (items[i] ^ items[j]).bit_count() <= 2 and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    df = spark.createDataFrame([(i, x - 2**64 if x >> 63 else x) for i, x in enumerate(items)], "id bigint, fingerprint bigint")
    found = {r.id: r.component for r in simhash.connected_components(simhash.near_links(df, 2, shard_size)).collect()}
    assert [found.get(i, i) for i in range(len(items))] == component


def test_near_copies(documents, odd_texts):
    rows = {r.doc_id: r for r in simhash.find_near_copies(documents([*odd_texts, *["copy of one text"] * 50])).collect()}
    assert len(rows) == len(odd_texts) + 50
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[0].fingerprint == "0" * 16
    assert rows[4].component_id == 3
    assert {rows[len(odd_texts) + k].component_id for k in range(50)} == {len(odd_texts)}
    assert simhash.find_near_copies(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(8).shuffle(order)
    edges = [(a, b) for a, b in zip(order, order[1:])] + [(500, 501), (501, 502), (600, 600)]
    got = {r.id: r.component for r in simhash.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500, 502: 500}


def test_languages(documents, odd_texts):
    # Made-up sentences of two languages.
    sample = {"en": "the house and the garden are near the river where we walk with them in the morning ",
              "de": "das haus und der garten liegen nahe am fluss wo wir mit ihnen am morgen spazieren gehen "}
    rng, rows = random.Random(9), []
    for i in range(200):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choice(sample[lang].split()) for _ in range(40)), lang, None, 0))
    model = language.fit(documents([*rows[:150], (900, None, "en", None, 0), (901, "text", None, None, 0)]))
    assert sorted(model) == ["de", "en"]
    got = {r.doc_id: r for r in language.classify(documents(rows), model).collect()}
    assert all(got[i].lang_pred == rows[i][2] and not got[i].rejected for i in range(150, 200))
    odd = {r.doc_id: r for r in language.classify(documents(odd_texts + ["123 !?"]), model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected for i in (0, 1, 2, len(odd_texts)))
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.classify(documents([]), model).count() == 0
    assert {r.lang_pred for r in language.classify(documents(odd_texts), language.fit(documents([]))).collect()} == {"und"}


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_against_edit_distance():
    entries = ["abcde$", "badcab$", "cab$", "dabcaab", "aaccb$"]
    lexicon, rng = FuzzyLexicon(entries), random.Random(10)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(0, 9))) for _ in range(20_000)]
    words += [e.strip("$")[:k] + c + e.strip("$")[k + d:] for e in entries for k in range(8) for c in ("", "x", "a") for d in (0, 1)]
    for word in words:
        near = [(min(_distance(word, e[:-1]) if e[-1] == "$" else _distance(word[:k], e) for k in range(len(word) + 1)), i)
                for i, e in enumerate(lexicon.entries)]
        want = min(((d, i) for d, i in near if d <= allowed_edits(lexicon.entries[i])), default=None)
        assert lexicon.look_up(word) == want, word


def test_toxicity(spark, documents, odd_texts):
    # Invented words stand for abuse.
    rng = random.Random(11)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    def text(bad):
        words = [rng.choice(plain) for _ in range(80)]
        for _ in range(4 * bad):
            words[rng.randrange(80)] = rng.choice(["grobnik", "zhurvath", "blexomir"])
        return " ".join(words)
    labelled = spark.createDataFrame([(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(800)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled)
    texts = [text(i % 2) for i in range(60)] + ["you grobnlk you zhurvat you blexomiir grobnik", *odd_texts]
    got = {r.doc_id: r for r in toxicity.score(documents(texts), model).collect()}
    assert [got[i].predicted for i in range(60)] == [i % 2 for i in range(60)]
    assert got[60].predicted == 1
    assert all(got[i].predicted == 0 for i in range(61, len(texts)))
    reader = toxicity.Reader(model)
    assert reader.read('he was called "grobnik" there')[0] < reader.read("you are a grobnik there")[0]
    assert toxicity.score(documents([]), model).count() == 0
    assert toxicity.fit(labelled.drop("toxic"), labelled.where("toxic = 0")).entries == ()


def test_toxicity_keeps_to_the_share_of_toxic_documents(spark, documents):
    # An invented word stands for abuse; half of the toxic documents do without it, as 60 of 1,140 documents without it are toxic.
    rows = [(i, "quiet words" + " grobnik" * (i < 60), int(i < 120)) for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    for sample_docs in (120, 4000):
        model = toxicity.fit(labelled.drop("toxic"), labelled, sample_docs)
        assert toxicity.score(documents(["quiet words"]), model).first().score == pytest.approx(60 / 1140, abs=0.01)
