"""Operators on single texts, against brute force, exact round trips and held-out accuracy.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.llm import language, licenses, packing, phrases, surrogates, token_files, tokens, toxicity
from recordflow.llm.staging import in_small_batches
from recordflow.sources.workspace import run_folder

DOCS = "doc_id long, text string, length int, score string"
ODD = [
    (1, None, 1, "a"), (2, "", None, None), (3, "MIT License  and\n\n two  spaces ", 3, "b"), (4, "word " * 30_000, 4, "c"),
    (4, "word " * 30_000, 4, "c"), (None, "née 漢字 🙂 don't", 5, "d"), (7, "<|endoftext|> the end", 6, "e"),
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokens.read_tokenizer()


def plain_ids(tokenizer: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    return [e.ids + [tokens.END_ID] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_equals_the_plain_tokenizer(tokenizer):
    pieces = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", ".", "1", "²", "é", " ", "\x1c", "漢", "🙂", ",", "_", ".\nA", "<|endoftext|>"]
    dice = random.Random(3)
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 12))) for _ in range(3_000)] + [t for _, t, *_ in ODD]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.TextEncoder(tokenizer).encode(texts)]
    assert found == plain_ids(tokenizer, texts)


def test_marks_at_the_end_of_words_are_known_apart(tokenizer, monkeypatch):
    monkeypatch.delitem(sys.modules, "recordflow_worker_state", raising=False)
    encoder = tokens.TextEncoder(tokenizer)
    texts = ["So, a word. Another word, a word.\nWord! a word", "a,  b.\n\nC. \x01, d \x02", "3, a., b\u00b2, </s>a, b.", "a.\nb", ","]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain_ids(tokenizer, texts)
    encoder.encode(["x word"])
    assert "word" in encoder._words and not {"word,", "word.", "word!"} & encoder._words.keys()


def test_only_the_pieces_between_sure_token_starts_are_kept(tokenizer, monkeypatch):
    monkeypatch.delitem(sys.modules, "recordflow_worker_state", raising=False)
    encoder = tokens.TextEncoder(tokenizer)
    texts = ["Caf\u00e9, a word;\n\nA word:a word2  word", "A word", "x" * 100]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == plain_ids(tokenizer, texts)
    assert encoder._words.keys() == {"", "a", "word"}
    assert encoder._inner.keys() == {"Caf\u00e9", ",", ";", "\n", "A", ":", "a", "2"}


@pytest.mark.parametrize("marks", [["<|start|>", "<|end|>"], ["[\u00e9]", "end,x"]])
def test_special_tokens_are_never_cut(tokenizer, marks):
    from tokenizers import AddedToken, Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    plain.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in marks])
    pieces = [*marks, *" \n\t',.<|>[]1a", "end", "\u00e9", "\u00a0", "\u2003", "\u00d7", "\u201d", "\u0416", "\u6f22", "  "]
    dice = random.Random(5)
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 12))) for _ in range(5_000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.TextEncoder(tokenizer, None, marks).encode(texts)]
    assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1_001, dtype=np.uint64).astype(np.uint32)
    payload = token_files.pack_ids(ids, bits)
    assert len(payload) == -(-1_001 * bits // 8)
    for start, count in ((0, 1_001), (3, 5), (1_000, 1), (17, 0)):
        assert token_files.unpack_ids(payload, bits, start, count).tolist() == ids[start : start + count].tolist()


def test_token_files_round_trip(spark, tokenizer):
    path = run_folder(spark, "test")
    token_files.write_token_files(spark.createDataFrame(ODD, DOCS), path, tokenizer, block_ids=50)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 4, 7]
    by_id = {doc: ids for (doc, *_), ids in zip(ODD, plain_ids(tokenizer, [t for _, t, *_ in ODD]))}
    start = 0
    for row in rows:
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, by_id[row.doc_id])
        start += len(row.ids) // 4


def test_token_files_of_an_empty_table(spark, tokenizer):
    path = run_folder(spark, "test")
    token_files.write_token_files(spark.createDataFrame([], DOCS), path, tokenizer)
    assert token_files.read_token_files(spark, path).count() == 0


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> int:
    """Sequences needed when each piece, longest first, goes where it leaves the smallest gap."""
    gaps: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [gap for gap in gaps if gap >= length]
            gap = min(fits) if fits else capacity
            if fits:
                gaps.remove(gap)
            gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_places_everything_without_gaps(seed):
    dice = random.Random(seed)
    counts = {dice.randint(1, 40): dice.randint(1, 30) for _ in range(20)}
    sequences: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(counts, 0)
    for length, first, end, sequence, each, place in packing.plan_packing(counts, 40):
        assert first == placed[length]
        placed[length] = end
        for number in range(end - first):
            sequences.setdefault(sequence + number // each, []).append((place + number % each * length, length))
    assert placed == counts
    for held in sequences.values():
        at = 0
        for place, length in sorted(held):
            assert place == at
            at += length
        assert at <= 40
    assert len(sequences) <= best_fit_decreasing(counts, 40)


def test_packed_documents(spark, tokenizer):
    rows = packing.pack_documents(spark.createDataFrame(ODD, DOCS), tokenizer, capacity=64, with_ids=True).collect()
    expected = {doc: ids for (doc, *_), ids in zip(ODD, plain_ids(tokenizer, [t for _, t, *_ in ODD]))}
    for doc, ids in expected.items():
        mine = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        copies = 2 if doc == 4 else 1
        assert sum(r.length for r in mine) == copies * len(ids)
        for r in mine:
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(r.ids) and (r.length == 64 or r.piece == 0)
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in used.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
    assert packing.pack_documents(spark.createDataFrame([], DOCS), tokenizer).count() == 0


def test_license_expressions():
    parse, allows = licenses.parse_expression, licenses.allows_use
    assert parse("MIT OR Apache-2.0 AND GPL-3.0") == ["mit", "apache-2.0", "gpl-3.0", "and", "or"]
    assert allows(parse("GPL-2.0 or MIT")) and not allows(parse("GPL-2.0 and MIT"))
    assert not allows(parse("(MIT or GPL-2.0) and GPL-3.0 with Classpath-exception-2.0"))
    assert parse("MIT and see below") == ["mit"] and parse("see the file") is None
    assert parse("LicenseRef-Own or 0BSD") == ["licenseref-own", "0bsd", "or"]
    assert parse("MIT and (") == ["mit"] and parse("and") is None and parse("") is None
    assert licenses.licenses_of(parse("GPL-2.0 with X or MIT")) == {"gpl-2.0", "mit"}


def test_license_scan(spark):
    rows = [
        (1, "The mit-LICENSE, mit license; permit license", 0, ""), (2, None, 0, ""),
        (3, "Lesser General Public License\nSPDX-License-Identifier: Apache-2.0 OR MIT", 0, ""), (4, "CC BY-NC 4.0", 0, ""),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    one, none, three, four = (found[i] for i in range(1, 5))
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.labels, one.permissive) == (7, 2, 1, 3, "mit", True)
    assert (none.n_words, none.n_base, none.first_word, none.labels, none.score) == (0, 0, None, "", 0)
    assert (three.base_labels, three.labels, three.first_word) == ("gpl", "apache-2.0,gpl,lgpl,mit", 1)
    assert (four.labels, four.permissive) == ("cc-by-nc", False)
    assert licenses.scan_licenses(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_surrogates_keep_kind_shape_and_identity(spark):
    texts = [
        "Mr. John Smith met Mrs Ana Smith; mail john@x.org or JOHN@x.org.", "+1 (807) 555-5623 and +1 807-555-5623 again",
        None, "", "password=65f08e5e2ed6b028bd, ip 29.17.38.84, card 4918187128635271", "Г-жа Анна Иванова",
    ]
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    first = found[0].text.replace(";", "").split()
    assert first[2] != "Smith" and first[0] == "Mr." and first[4] == "Mrs"
    assert first[2][:-1] == first[6][:-1] and first[6][-1] == "a"  # one surname, ending by gender
    assert first[8].lower() == first[10].lower().rstrip(".") and first[8].endswith("@example.com")
    phone, other = found[1].text.removesuffix(" again").split(" and ")
    assert phone.startswith("+1 (") and [c for c in phone if c.isdigit()] == [c for c in other if c.isdigit()]
    assert "555-5623" not in phone
    assert (found[2].text, found[3].text, found[2].n_replaced) == (None, "", 0)
    assert found[4].n_replaced == 3 and found[4].text.startswith("password=") and "65f08e" not in found[4].text
    assert all(not c.isalpha() or "Ѐ" <= c <= "ӿ" for c in found[5].text)
    assert found[0].score == "s"
    again = surrogates.replace_personal_data(docs, "other key").where("doc_id = 1").first()
    assert again.text != found[1].text


def test_surrogates_of_many_short_names_stay_distinct(spark):
    names = [a + b + "@x.org" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    docs = spark.createDataFrame([(i, name, 0, "") for i, name in enumerate(names)], DOCS)
    found = [r.text for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len(set(found)) == len(names)


def test_whole_names_and_later_mentions_are_replaced(spark):
    texts = [
        "Mr John Smith came. Smith's dog and Smith left; Smithers stayed.", "Mr J. Smith", "Mrs Anna Maria Schmidt sang",
        "Herr Ludwig van Beethoven", "Mr 王伟, 王伟说", "Mrs Smith said Smith",
    ]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    for i, names in enumerate(["John Smith", "J. Smith", "Anna Maria Schmidt", "Ludwig Beethoven", "王伟", "Smith"]):
        assert not set(names.split()) & set(found[i].text.replace("'", " ").replace(";", " ").replace(",", " ").split())
    surname = found[1].text.split()[2]
    assert found[0].text.split(" ", 2)[2] == f"{surname} came. {surname}'s dog and {surname} left; Smithers stayed."
    assert found[2].text.endswith(" sang") and " van " in found[3].text and "王伟" not in found[4].text
    assert found[4].text.endswith("说") and len(set(found[5].text.split()[1::2])) == 1


def test_no_two_surnames_share_a_form(spark):
    names = [a + b + c for a in "BDFGK" for b in "aeiou" for c in "lt"]
    texts = [f"{title} {name}" for i, name in enumerate(names) for title in ("Mr", "Mrs")[: 1 + i % 2]]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.text.split()[1] for r in surrogates.replace_personal_data(docs, "key").collect()}
    owners: dict[str, set[str]] = {}
    for i, text in enumerate(texts):
        owners.setdefault(found[i], set()).add(text.split()[1])
    assert all(len(names) == 1 for names in owners.values())


def test_toxicity_on_held_out_texts(spark):
    dice = random.Random(5)
    calm = ["river", "table", "music", "window", "garden", "letter", "silver", "market", "summer", "paper"]

    def text(toxic: int) -> str:
        words = dice.choices(calm, k=30)
        return " ".join(words[:10] + ["vilest"] * toxic + words[10:])

    rows = [(i, text(i % 2), 0, "kept") for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, 0, "kept")], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id is not None)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 401
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).count() == 401


def test_toxicity_fit_writes_no_more_than_its_texts(spark, tmp_path, monkeypatch):
    dice = random.Random(6)
    texts = ["".join(dice.choices("abcdefghijklmnop", k=5_000)) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, 0, "") for i, text in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    monkeypatch.setattr("recordflow.llm.staging.run_folder", lambda spark, name: f"{tmp_path}/{name}")
    toxicity.fit_toxicity(docs, labels)
    written = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet") if path.is_file())
    assert 0 < written < 2 * sum(map(len, texts))


def test_scoring_toxicity_frees_what_encoders_keep(tokenizer, monkeypatch):
    monkeypatch.delitem(sys.modules, "recordflow_worker_state", raising=False)
    tokens.TextEncoder(tokenizer).encode(["some words to keep"])
    kept = sys.modules["recordflow_worker_state"].vocabularies
    assert kept
    batch = pa.RecordBatch.from_pydict({"text": ["one", None]})
    assert [part.num_rows for part in toxicity._few_texts(iter([batch]))] == [2] and not kept
    assert tokens.TextEncoder(tokenizer).encode(["some words"]) and kept


def test_wide_rows_reach_python_a_few_at_a_time(spark):
    wide = spark.range(60, numPartitions=1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    found = [row.n for row in in_small_batches(wide).mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 60 and max(found) <= 10


@pytest.mark.parametrize("text", ["", "a", "Noon at noon at NOON, straße", "ab" * 500])
def test_ngrams_are_counted_in_any_case(text):
    raw = f" {text} ".encode()
    raw = b"".join(bytes([b]).lower() for b in raw)
    grams = Counter(raw[at : at + size] for size in toxicity.NGRAM_SIZES for at in range(len(raw) - size + 1))
    found, counts = toxicity.ngram_counts(text)
    assert sorted(counts.tolist()) == sorted(grams.values())
    assert (np.diff(found) > 0).all()


def test_phrases_inside_equal_passages_are_equal():
    dice = random.Random(1)
    passage = "".join(dice.choices("abcdefgh ", k=3_000))
    texts = [passage, "".join(dice.choices("abcdefgh ", k=777)) + passage, "".join(dice.choices("abcdefgh ", k=3_000))]
    prints = phrases.fingerprints(texts)
    assert phrases.likeness(prints[0], prints[1]) > 0.6 > 0.1 > phrases.likeness(prints[0], prints[2])
    assert (phrases.fingerprints(["x", "", passage])[2] == prints[0]).all()


def test_comparison_with_edits(spark):
    from hashlib import sha256

    texts = [f"text {i} " * (i % 5) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in phrases.compare_with_edits(docs).collect()}
    assert len(found) == 40
    for i, text in enumerate(texts):
        edited = text[: len(text) - len(text) // 2] + texts[i - 1][: len(text) // 2]
        assert found[i].edited_sha256 == sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert phrases.compare_with_edits(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)
    assert phrases.compare_with_edits(docs.limit(0)).count() == 0
    assert phrases.compare_with_edits(docs.limit(1)).first().near_next == 1


def test_very_long_odd_texts_are_scanned_in_one_go():
    """Made-up texts of 5 MB that would take hours if each mark were followed to the end."""
    scan = licenses.LicenseScanner().scan
    tag = "SPDX-License-Identifier: MIT and "
    assert scan(tag * 150_000)[5] == "mit"
    assert scan("SPDX-License-Identifier: MIT" + " or MIT" * 700_000)[5] == "mit"
    for piece in ("<", "<!--", "<script>", "</script", "<nav "):
        language.visible_text(piece * (5_000_000 // len(piece)))


def test_visible_text():
    page = "a<!-- <b> -->b<SCRIPT x>1 < 2</script >c<style>d</style><p>e &amp; f</p><!-- g <i>h</i> i < j"
    assert language.visible_text(page).split() == ["a", "b", "c", "e", "&", "f", "h", "i", "<", "j"]


def test_whole_names_and_addresses_are_replaced(spark):
    long = "Abcde" + "fgh" * 20
    texts = [
        f"Mr {long} said", f"write to {'x' * 70}@example.com now", "Mr 欧阳小明, hello",
        "Mrs Ana Bea Cleo Dora Ella Fina Gina Hedda Iris came",
    ]
    docs = spark.createDataFrame([(i, t, len(t), "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    left = [long[-10:], "xxxxx", "明", "Iris"]
    assert not [i for i, part in enumerate(left) if part in found[i]]


def test_host_and_markup_outweigh_an_empty_text(spark):
    words = {"en": "the house with that water", "de": "das haus mit dem wasser", "fr": "la maison avec cette eau"}
    labelled = spark.createDataFrame([(text, lang) for lang, text in words.items()] * 20 + [(None, None)], "text string, lang string")
    model = language.fit_languages(labelled)
    rows = [(i, words["de"], None, None, "a.example.de") for i in range(50)]
    rows += [(100, None, None, None, "a.example.de"), (101, None, "<html lang='fr'><p>la maison avec</p>", "fr", None), (102, "", None, None, None)]
    items = spark.createDataFrame(rows, "id int, text string, html string, declared string, host string")
    found = {r.id: r for r in language.identify_languages(items, model).collect()}
    assert (found[0].lang, found[100].lang, found[101].lang) == ("de", "de", "fr")
    assert found[100].probability < found[0].probability and found[102].lang == "de"
    assert language.visible_text("<style>p{}</style><p>a &amp; b</p><!-- c -->").split() == ["a", "&", "b"]
    url = spark.range(1).select(language.host_of(F.lit("https://me@WWW.X.org:80/en?a=b")).alias("h")).first().h
    assert url == "www.x.org"


def test_three_hundred_languages_are_told_apart(spark):
    """Made-up languages, each with ten words of its own."""
    dice = random.Random(9)
    words = [["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(10)] for _ in range(300)]
    text = lambda i: " ".join(dice.choices(words[i], k=20))
    model = language.fit_languages(spark.createDataFrame([(text(i), f"l{i}") for i in range(300)] * 2, "text string, lang string"))
    assert len(model[0]) == 300
    rows = [(i, text(i), None, None, f"h{i % 7}.org") for i in range(300)]
    items = spark.createDataFrame(rows, "id int, text string, html string, declared string, host string")
    found = language.identify_languages(items, model).collect()
    assert all(r.lang == r.text_lang == f"l{r.id}" for r in found) and len(found) == 300


def test_language_evidence_equals_plain_sums(spark):
    """Bayes' rule written out for each item, on made-up words."""
    words = {"en": "the house with", "de": "das haus mit", "fr": "la maison avec"}
    labelled = [(text, lang) for lang, text in words.items()] * 3
    model = language.fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(i, " ".join(words[x] for x in pair), None, said, host) for i, (pair, said, host) in enumerate([
        (("en", "de"), "en", "a.de"), (("de",), "de", "a.de"), (("fr", "de"), None, "b.de"), (("fr",), "fr", None), (("en",), "de", "c.com"),
    ])]
    schema = "id int, text string, html string, declared string, host string"
    items = spark.createDataFrame(rows, schema)
    logs = {r.id: np.array(r.likelihoods) for r in language.text_evidence(items, model).collect()}
    shares = {i: np.exp(x) for i, x in logs.items()}
    total = lambda keep: sum((shares[r[0]] for r in rows if keep(r)), np.zeros(3))
    suffix = lambda host: host and host.rsplit(".", 1)[1]
    smooth = lambda n, around: (n + language.SMOOTHING * around) / (n.sum() + language.SMOOTHING)
    whole = total(lambda r: True)
    overall = (whole + 1) / (whole.sum() + 3)
    for r in language.identify_languages(items, model).collect():
        _, _, _, said, host = rows[r.id]
        around = smooth(total(lambda o: suffix(o[4]) == suffix(host)), overall)
        weights = shares[r.id] * (overall if host is None else smooth(total(lambda o: o[4] == host), around))
        if said:
            weights = weights * (total(lambda o: o[3] == said) + 0.01) / (whole + 1)
        assert r.lang == model[0][weights.argmax()] and r.probability == pytest.approx(weights.max() / weights.sum())
    assert language.identify_languages(items.limit(0), model).count() == 0


#: Made-up sentences; names of people stand in brackets.
PEOPLE = """
Yesterday [John Smith] met Dr. [Anna Klein] in London. Later [Smith] went home.
Prof. [Miller] wrote to [Mary-Ann O'Neill] about the New York office.
Mr. [Will Young] left. Young people will stay, and [Young] knows it.
The Green Party and Black Friday have nothing to do with [Susan B. Parker].
[Robert Green] sings. Green tea is served, says [Green] again.
Herr Dr. [Stein] und Frau [Ursula von der Heide] wohnen in Bad Homburg.
Gestern kam [Jürgen Brandt] nach Berlin. [Brandt] blieb bis Montag.
Die Deutsche Bahn schreibt an Frau [Schulze] und [Klaus Weber] in Ulm.
Le Petit Prince est un livre; Mme [Dubois] et [Pierre Lefèvre] le lisent.
Hier [Camille Roux] a vu la Tour Eiffel avec Monsieur [Garnier].
El Sr. [García] y la Sra. [Ortega] viven en Buenos Aires con [José Luis Romero].
Ayer [Lucía Navarro] visitó San Sebastián. [Navarro] vuelve el lunes.
The Bank of England, Red Cross and United Nations met on Monday Morning.
Later [Thaddeus Quill] sent a letter to [Ottoline Marsh] from Oxford Street.
"""


def test_people_are_found_in_four_languages(spark):
    import re

    lines = PEOPLE.strip().split("\n")
    docs = spark.createDataFrame([(i, re.sub(r"[\[\]]", "", line), 0, "") for i, line in enumerate(lines)], DOCS)
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    hit = missed = wrong = 0
    for i, line in enumerate(lines):
        new = found[i].split(" ")
        inside = False
        for old, word in zip(line.split(" "), new, strict=True):
            inside = inside or "[" in old
            changed = re.sub(r"[\[\]]", "", old) != word
            if inside and not re.fullmatch("von|der", old):
                hit, missed = hit + changed, missed + (not changed)
            else:
                wrong += changed
            inside = inside and "]" not in old
    print(f"precision {hit / (hit + wrong):.3f}, recall {hit / (hit + missed):.3f}")
    # Two rare given names without a title stay unknown.
    assert wrong == 0 and missed == 4


def test_long_addresses_of_machines_are_replaced(spark):
    texts = ["from 2a02:8109:9c40:1b2c:0:0:0:1 on", "from 2A02:8109::1b2c, at 12:30:45", "std::vector, add::bad and a::b"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert found[0].startswith("from 2001:db8:") and found[0].endswith(" on") and "8109" not in found[0] + found[1]
    assert found[1].endswith(", at 12:30:45") and found[2] == texts[2]
