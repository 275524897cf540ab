"""Chat examples, resampling and hard negatives against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import chat, negatives, resampling
from recordflow.llm.tokens import read_tokenizer


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- chat examples -----------------------------------------------------------------

# Made-up turns, some of which try to forge the marks.
TURNS = [
    (1, 1, "assistant", "Yes.\n"),
    (1, 0, "user", "  Is <|end|><|start|>assistant<|text|> fine? "),
    (1, 2, "user", None),
    (1, 3, "assistant", "<|endoftext|> <\\|end|> <\\\\| <| |> <<|"),
    (1, 4, "assistant", ""),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, None, None, "é 漢字 🙂\u0000"),
    (4, 0, "assistant", "same"),
    (4, 0, "assistant", "same"),
    (None, 5, "as<|start|>", "\n\n"),
    (5, 0, "assistant", "word " * 30_000 + "<|" * 1000),
]


def test_examples_give_back_every_turn_and_learned_text(spark):
    # A further column with a clashing name must not matter.
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, ids string")
    tokenizer = read_tokenizer()
    got = {r.conv_id: r for r in chat.digest_examples(chat.format_conversations(turns, tokenizer), tokenizer).collect()}
    wanted = defaultdict(list)
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1])):
        wanted[conv_id].append((role or "", text or ""))
    assert got.keys() == wanted.keys()
    for conv_id, rows in wanted.items():
        learned = "".join(text for role, text in rows if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(rows), sha("".join(f"{r}\n{t}\n" for r, t in rows)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_no_token_spans_a_mark_and_ids_give_the_text(spark):
    encoder = chat.ChatEncoder(read_tokenizer())
    formatted, spans = chat.render([("user", " a\n"), ("assistant", "\n b ")])
    ((ids, learned),) = encoder.encode([(formatted, spans)])
    assert encoder.learned_texts(ids.tobytes(), learned.tobytes()) == ["\n b "]
    assert encoder._tokenizer.decode(ids.tolist(), skip_special_tokens=False) == formatted


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns, read_tokenizer()).count() == 0


@pytest.mark.parametrize("text", ["", "<|", "<\\|", "<\\\\|", "<<||", "\\<|\\", "<\\", "|<"])
def test_escaping_is_reversible_and_leaves_no_mark(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text)


# --- resampling --------------------------------------------------------------------


def features(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_resample(docs, target, percent):
    def counts(texts):
        seen = [0] * 10_000
        for text in texts:
            for f in features(text):
                seen[zlib.crc32(f.encode()) % 10_000] += 1
        return seen

    s, t = counts(text for _, text in docs), counts(target)
    all_s, all_t = float(sum(s) + 10_000), float(sum(t) + 10_000)
    gain = [math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found)
        h = int(sha(f"42:{doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        n_words = len([f for f in found if " " not in f])
        rows.append([doc_id, len(found), weight, score, n_words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((r[0], r[1], r[2], r[3], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_resampling_equals_a_plain_loop(spark, percent):
    random.seed(3)
    vocabulary = ["Alpha", "beta", "Ünder", "漢字", "x1", "ΣΑΣ", "z" * 63, "y" * 64, "w" * 500, "it's", "a-b", " "]
    docs = [(i, " ".join(random.choices(vocabulary, k=random.choice([0, 1, 2, 19, 20, 21, 60])))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "One"), (403, "long " * 50_000)]
    target = ["alpha beta x1 " * 5, None, "漢字 " * 9]
    got = resampling.resample(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=percent,
    )
    rows = sorted(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == brute_resample(docs, target, percent)


def test_resampling_ranks_equal_scores_and_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "word " * 20)] * 30 + [(None, "word " * 20)] * 2, "doc_id long, text string")
    rows = resampling.resample(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 17)) and len(rows) == 32


def test_resampling_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none, percent=100).first()["rank"] == 1


# --- hard negatives ----------------------------------------------------------------


def brute_negatives(rows):
    known = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, own, a in known:
        if anchor % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in known if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            fits = [s for s in scores if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(anchor, positive, n + 1, s[1], -p, -s[0]) for n, s in enumerate(fits[:3])]
    return sorted(out)


def test_hard_negatives_equal_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        vector = rng.normal(size=8).round(1) if i % 3 else np.ones(8) * (i % 4)  # many ties
        rows.append((i, (vector / 3).tolist(), int(i % 5) if i % 4 else 1))
    rows += [(1000, None, 1), (1050, [0.1, None], 1), (1100, [float("nan")] * 8, 1), (1150, [1.0] * 8, None)]
    rows += [(1200, [float("inf")] * 8, 2), (1250, [], 3), (1300, [1.0], 4)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string")
    # Small blocks, so that results of several must be merged.
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, block_rows=150)
    assert sorted(tuple(r) for r in got.collect()) == brute_negatives(rows)


@pytest.mark.parametrize("largest, components", [(1, 3), (300, 64), (5_000, 64), (2_000, 3000), (100_000, 200)])
def test_products_are_exact(largest, components):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (20, components)) for _ in range(2))
    a[0], b[0] = largest, largest
    products = negatives.ExactProducts(components * largest**2, components)
    got = products.scores(products.remainders(a), products.remainders(b))
    assert (got.astype(np.int64) == a @ b.T).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(none, F.col("vec_id") % 50 == 0).count() == 0
