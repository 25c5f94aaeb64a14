import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from termloom.llm import queries, queries_sql, source_divergence
from termloom.llm.source_divergence import SourceDivergence
from tests.llm.corpus import sort_rows, words
from tests.support.compare import assert_matches_sql

TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "text string, lang string, source string"


def _generate_rows():
    rng = random.Random(0)
    terms = [
        "".join(rng.choices("abCDéÉ😀￮", k=rng.randint(1, 4))) for _ in range(4000)
    ]

    def make_text(n_terms):
        return "".join(
            rng.choice(terms[: rng.choice([9, 4000])]) + "1 _" for _ in range(n_terms)
        )

    sources = [None, "", "É", "😀", "￮", *"abcd", *"h" * 5]
    rows = [
        (make_text(150), rng.choice(["en"] * 8 + [None, ""]), s) for s in sources * 25
    ]
    duplicates = [(make_text(30), "en", "twin")] * 2
    duplicates += [(duplicates[0][0], "en", "twin too")] * 2
    edge_cases = [
        (None, "en", "silent"),
        ("", "rare", "a"),
        ("once", "rare", "b"),
        ("a", "alone", "a"),
    ]
    return rows + duplicates + edge_cases + [(make_text(40_000), "en", "long")]


def _brute_force_divergence(rows, min_documents):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        term_counts[lang or "", source or ""].update(words(text, TERM_PATTERN))
        doc_freqs[lang or ""].update(set(words(text, TERM_PATTERN)))

    def estimate_probs(lang, counts):
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        mass = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // mass for term in vocabulary}

    def rank_by_score(group, scores):
        order = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank) for rank, item in enumerate(order, 1)
        ]

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    pairs, terms = [], []
    for group, counts in term_counts.items():
        source_counts = {
            source: n for (lang, source), n in term_counts.items() if lang == group[0]
        }
        p, q = estimate_probs(group[0], counts), estimate_probs(
            group[0], sum(source_counts.values(), Counter())
        )
        other_probs = {
            source: estimate_probs(group[0], n)
            for source, n in source_counts.items()
            if source != group[1]
        }
        divergences = {
            source: sum(compute_term_divergences(p, probs).values())
            for source, probs in other_probs.items()
        }
        pairs += rank_by_score(group, divergences)
        overrepresented = {
            term: prob for term, prob in p.items() if counts[term] and prob > q[term]
        }
        terms += rank_by_score(group, compute_term_divergences(overrepresented, q))[:10]
    return sort_rows(pairs), sort_rows(terms)


def test_source_divergence_matches_sql(spark, corpus_dir):
    actual = queries.source_divergence(spark, corpus_dir)
    assert_matches_sql(actual, queries_sql.SOURCE_DIVERGENCE, corpus_dir)


def test_multiple_bands_and_blocks_match_brute_force(
    spark, monkeypatch, nothing_fits_broadcast
):
    for name, value in {
        "_BAND_SOURCES": 4,
        "_BLOCK_WORDS": 2,
        "_SHARDS_PER_TASK": 1,
    }.items():
        monkeypatch.setattr(source_divergence, name, value)
    rows = _generate_rows()
    conflicting_columns = dict.fromkeys(["term", "n", "shard", "value"], F.lit(0))
    divergence = SourceDivergence.fit(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns), 3
    )
    expected_pairs, expected_terms = _brute_force_divergence(rows, min_documents=3)
    assert sort_rows(divergence.pairs().collect()) == expected_pairs
    assert sort_rows(divergence.distinctive_terms().collect()) == expected_terms
    assert ("rare", "a", "b", 0, 1) in expected_pairs and divergence.blocks.filter(
        "block > 0"
    ).count()


def test_bitmaps_decode_to_term_counts(spark):
    divergence = SourceDivergence.fit(spark.createDataFrame(_generate_rows(), SCHEMA))
    decoded = [
        (*bitmap[:4], 64 * bitmap.word + bit)
        for bitmap in divergence.bitmaps().collect()
        for bit in range(64)
        if bitmap.bits >> bit & 1
    ]
    counts = divergence.counts.select("lang", "source", "n", "shard", "place").collect()
    assert decoded and sort_rows(decoded) == sort_rows(counts)


def test_probabilities_stay_exact_for_trillions_of_occurrences(spark):
    count, mass = 7 * 10**12 + 1, 21 * 10**12 + 10
    df = spark.createDataFrame([(count, mass)], "n long, mass long")
    (actual,) = df.select(source_divergence._probability(F.col("n"), "mass")).first()
    assert actual == 1 + 10**9 * (count + 2) // mass
