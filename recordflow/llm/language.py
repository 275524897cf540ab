"""Language identification that weighs a text against where it comes from.

Four kinds of evidence are combined by Bayes' rule: how likely the text's
character n-grams are in each language, the language that its markup declares,
the suffix of its address, and how often its host publishes in each language.
The last three are learned from the table itself by grouped aggregation. A
host's shares are smoothed towards those of its domain suffix, and these towards
the shares in the whole table, so a host seen once says little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.staging import in_small_batches, staged

#: Character n-grams of these many bytes, hashed into 2 ** HASH_BITS counters.
NGRAM_SIZES = (2, 3, 4)
HASH_BITS = 15
#: Pseudo-counts that a smaller group takes over from the larger one around it.
SMOOTHING = 20.0
#: A text's n-grams overlap and repeat; they count as this share of as many independent ones,
#: and never as more than MOST_NGRAMS.
INDEPENDENT, MOST_NGRAMS = 0.2, 500
#: Languages that a task counts before it passes its counts on, at 256 KB each.
COUNTED_AT_ONCE = 64

_HIDDEN = re.compile(r"(?i)<(script|style|nav|template)\b")
_ENDS = {
    "!--": re.compile("-->"), **{name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "nav", "template")}
}
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def visible_text(html: str | None) -> str:
    """The text of a page without scripts, styles, menus, comments and tags.

    Reads the page once from front to back: an end that is missing is looked for once only.
    """
    html = html or ""
    seen, at, missing = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        hidden = _HIDDEN.match(html, start)
        what = "!--" if html.startswith("<!--", start) else hidden and hidden[1].lower()
        end = None
        if what and what not in missing:
            found = _ENDS[what].search(html, start + 4)
            end = found and found.end()
            if end is None:
                missing.add(what)
        if end is None:
            end = html.find(">", start) + 1
            if not end:
                break  # no further tag is closed, so the rest is text
        seen += html[at:start], " "
        at = end
    seen.append(html[at:])
    return unescape("".join(seen))


def declared_language(html: Column) -> Column:
    """The two- or three-letter language code of a page's ``html`` tag, else null."""
    code = F.regexp_extract(html, r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.lower(F.nullif(code, F.lit("")))


def host_of(url: Column) -> Column:
    """The host name of an address in lower case, else null."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def suffix_of(host: Column) -> Column:
    """What follows the last dot of a host name, else null."""
    return F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit(""))


def _ngrams(text: str | None) -> np.ndarray:
    codes = np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8).astype(np.uint32)
    found, grams = [], codes
    for size in range(2, max(NGRAM_SIZES) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in NGRAM_SIZES:
            found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(found)


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods of each hashed n-gram, from all rows of (text, lang).

    Each task counts whole texts into one array per language, so what is
    shuffled doesn't grow with the texts. All languages take part, the one with
    the most texts first; each adds 128 KB to what a task holds when it scores
    texts. Rows without a language are ignored.
    """

    def passed_on(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], names=["lang", "bin", "n"]
            )
        sums.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if lang not in sums:
                    if len(sums) == COUNTED_AT_ONCE:
                        yield from passed_on(sums)
                    sums[lang] = np.zeros(1 << HASH_BITS, np.int64)
                sums[lang] += np.bincount(_ngrams(text), minlength=1 << HASH_BITS)
        yield from passed_on(sums)

    marked = labelled.where("lang is not null").select("text", "lang")
    names = [row.lang for row in marked.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()]
    counts = (
        marked.mapInArrow(count, "lang string, bin long, n long")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.array_agg(F.struct("bin", "n")).alias("counts"))
    )
    logs = np.empty((1 << HASH_BITS, len(names)), np.float32)
    # One row per language, each with at most one entry per counter.
    for row in counts.select("lang", "counts.bin", "counts.n").toLocalIterator():
        seen = np.full(1 << HASH_BITS, 0.5)
        seen[row.bin] += row.n
        logs[:, names.index(row.lang)] = np.log(seen / seen.sum())
    return names, logs


def text_evidence(items: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Adds ``likelihoods``, the logarithm of each language's share, in place of ``text`` and ``html``.

    An item's text counts, else the visible text of its html. Without either,
    all languages are equally likely.
    """
    names, logs = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, html in zip(batch.column("text").to_pylist(), batch.column("html").to_pylist()):
                text = visible_text(html) if text is None else text
                sums = np.zeros(len(names))
                if text.strip() and names:
                    grams = _ngrams(text)
                    counts = np.bincount(grams)
                    used = np.flatnonzero(counts)
                    sums = counts[used] @ logs[used] * min(INDEPENDENT, MOST_NGRAMS / len(grams))
                    sums -= sums.max()
                found.append((sums - np.log(np.exp(sums).sum())).tolist() if names else [])
            kept = batch.drop_columns(["text", "html"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(found, pa.list_(pa.float64()))], names=[*kept.schema.names, "likelihoods"]
            )

    kept = in_small_batches(items).drop("text", "html")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return items.select(*kept.columns, "text", "html").mapInArrow(run, f"{schema}, likelihoods array<double>")


def _share_of_best(logs: Column) -> Column:
    """The share of the largest of several weights, given their logarithms."""

    def add(seen: Column, x: Column) -> Column:
        best = F.greatest(seen["best"], x)
        total = seen["total"] * F.exp(seen["best"] - best) + F.exp(x - best)
        return F.struct(best.alias("best"), total.alias("total"))

    start = F.struct(F.lit(-1e300).alias("best"), F.lit(0.0).alias("total"))
    return F.aggregate(logs, start, add, lambda seen: 1 / seen["total"])


def identify_languages(items: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Adds the most probable language to ``items`` (text, html, declared, host, ...).

    Returns all other columns, suffix, text_lang (by the text alone), lang and
    probability. ``declared`` and ``host`` may be null: such evidence is left
    out. A text without content follows the other evidence. Ties go to the
    language with more labelled texts. Without any language in the model, lang
    is null.
    """
    names = model[0]
    evidence = staged(text_evidence(items.withColumn("suffix", suffix_of(F.col("host"))), model), "language-evidence")
    if not names:
        return evidence.drop("likelihoods").withColumns(
            {"text_lang": F.lit(None).cast("string"), "lang": F.lit(None).cast("string"), "probability": F.lit(0.0)}
        )

    def sums(*keys: str) -> DataFrame:
        """Expected number of items per language, by the texts alone, and of all languages."""
        shares = evidence.select(*keys, F.posexplode("likelihoods").alias("_place", "_log"))
        counts = shares.groupBy(*keys, "_place").agg(F.sum(F.exp("_log")).alias("_count"))
        return counts.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("_place", "_count")))["_count"].alias("_n"), F.sum("_count").alias("_total")
        )

    def smoothed(around: Column) -> Column:
        return F.zip_with("_n", around, lambda n, share: (n + SMOOTHING * share) / (F.col("_total") + SMOOTHING))

    held = sums().first()
    whole = np.array(held._n if held and held._n else [0.0] * len(names))
    constant = lambda values: F.lit(values.tolist()).cast("array<double>")
    overall = (whole + 1) / (whole.sum() + len(names))

    # From the whole table to suffixes to hosts; one row per host.
    suffixes = sums("suffix").select(F.col("suffix").alias("_suffix"), smoothed(constant(overall)).alias("_around"))
    hosts = staged(
        sums("suffix", "host").where("host is not null")
        .join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")))
        .select(F.col("host").alias("_host"), F.transform(smoothed(F.col("_around")), lambda x: F.log(x)).alias("_prior")),
        "host-languages",
    )
    # How often items of each language declare a given one.
    says = F.zip_with("_n", constant(whole), lambda n, all_items: F.log((n + 0.01) / (all_items + 1)))
    declarations = staged(
        sums("declared").where("declared is not null").select(F.col("declared").alias("_declared"), says.alias("_says")),
        "declared-languages",
    )
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    prior = F.coalesce("_prior", constant(np.log(overall)))
    fused = add(add(F.col("likelihoods"), prior), F.coalesce("_says", constant(np.zeros(len(names)))))
    best = lambda logs: F.element_at(F.lit(names), F.array_position(logs, F.array_max(logs)).cast("int"))
    return (
        evidence.join(hosts, F.col("host") == F.col("_host"), "left")
        .join(declarations, F.col("declared") == F.col("_declared"), "left")
        .withColumn("_fused", fused)
        .withColumn("text_lang", best(F.col("likelihoods")))
        .withColumn("lang", best(F.col("_fused")))
        .withColumn("probability", _share_of_best(F.col("_fused")))
        .drop("likelihoods", "_host", "_prior", "_declared", "_says", "_fused")
    )
