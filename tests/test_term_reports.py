"""Check approximate aggregates and reports with no SQL equivalent against exact counts."""

import unicodedata
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.functions.stemming import stem
from termloom.functions.text import lower_case, tokenize
from termloom.operators import features, term_reports, text
from termloom.plans import features as feature_plans
from termloom.plans import text as text_plans
from tests.support import brute_force
from tests.support.compare import assert_rows, read_rows, collect_rows

corpus = cache(brute_force.corpus)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ9é𝑥²-.( \t\n\v\f\r\xa0\x1c\x85\N{COMBINING ACUTE ACCENT}"),
        min_size=40,
    )
)
def test_tokenize_matches_reference_on_arbitrary_text(spark, texts):
    df = spark.createDataFrame([(body,) for body in texts], "text string")
    assert collect_rows(df.select(tokenize("text"))) == [
        (brute_force.tokenize_text(t),) for t in texts
    ]


@pytest.mark.parametrize("lowercase, last", [(False, "Models"), (True, "models")])
def test_default_lexicon(spark, lowercase, last):
    lexicon = text.Lexicon.of(None, text.english_stop_words(spark), lowercase)
    body = "The x1 multi-task Models, et al. 2019"
    documents = spark.createDataFrame([(1, body)], ["id", "text"])
    assert_rows(
        text.prepare_text(documents, ["id"], lexicon), [(1, ["x", "multitask", last])]
    )


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        lowered = collect_rows(
            spark.createDataFrame([("IDÉE",)], ["word"]).select(lower_case("word"))
        )
    finally:
        locale.setDefault(original_locale)
    assert lowered == [("idée",)]


def test_extended_stop_list(spark):
    lexicon = text.Lexicon.of(None, text.english_stop_words(spark))
    extended = lexicon.with_stop_words(spark.createDataFrame([("FIGURE",)], ["word"]))
    documents = spark.createDataFrame([(1, "the Figure shows")], ["id", "text"])
    assert_rows(text.prepare_text(documents, ["id"], extended), [(1, ["shows"])])


@pytest.mark.parametrize("partitions", [1, 5])
def test_vocabulary_cap_breaks_ties_by_term(spark, partitions):
    counts = spark.createDataFrame([("c", 2), ("b", 1), ("a", 1)], ["term", "n"])
    vocabulary = features.fit_vocabulary(counts.repartition(partitions), size=2)
    assert_rows(vocabulary, [(0, "c", 2), (1, "a", 1)])


def test_lemma_gaps(spark, data_dir):
    lemmas = {row["form"]: row["lemma"] for row in read_rows(data_dir, "lemmas")}
    papers = [
        brute_force.tokenize_text(row["full_text"])
        for row in read_rows(data_dir, "papers")
    ]
    doc_freq = Counter(token for tokens in papers for token in set(tokens))
    expected = [
        (token, lemmas[normalized], n, doc_freq[token])
        for token, n in Counter(token for tokens in papers for token in tokens).items()
        for normalized in [unicodedata.normalize("NFKC", token).lower()]
        if token not in lemmas and normalized in lemmas
    ]
    assert_rows(text_plans.lemma_gap_report(spark, data_dir), expected)


def test_frequent_terms(spark, data_dir):
    counts = Counter(term for paper in corpus(data_dir) for term in paper["terms"])
    total = counts.total()
    rows = collect_rows(feature_plans.approx_frequent_terms(spark, data_dir))
    assert {term for term, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for term, estimate, reported_total in rows:
        assert reported_total == total
        assert abs(estimate - counts[term]) <= total / 2000 <= counts[term]


def test_vocabulary_growth(spark, data_dir):
    terms = defaultdict(list)
    for paper in corpus(data_dir):
        terms[paper["year"]] += paper["terms"]
    rows = sorted(collect_rows(feature_plans.approx_vocabulary_growth(spark, data_dir)))
    seen_terms = set()
    assert [row[0] for row in rows] == sorted(terms.keys() - {None})
    for year, n_terms, *estimates in rows:
        seen_terms.update(terms[year])
        assert n_terms == len(terms[year])
        assert estimates == pytest.approx(
            [len(set(terms[year])), len(seen_terms)], rel=0.05, abs=2
        )


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for paper in corpus(data_dir):
        lengths[paper["year"]].append(
            len(brute_force.tokenize_text(paper["full_text"]))
        )
    rows = sorted(
        collect_rows(feature_plans.approx_paper_length_quantiles(spark, data_dir))
    )
    years = sorted(lengths.keys() - {None})
    assert [row[:2] for row in rows] == [
        (year, pct) for year in years for pct in (1, 50, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for year, pct, n_papers, n_tokens in rows:
        assert n_papers == len(lengths[year]) and n_tokens in lengths[year]
        assert sum(n < n_tokens for n in lengths[year]) <= (pct + 0.5) / 100 * n_papers
        assert sum(n <= n_tokens for n in lengths[year]) >= (pct - 0.5) / 100 * n_papers


def test_only_related_words_share_a_stem(spark):
    families = [
        "privacy private Privately",
        "differential differentially",
        "submodular submodularity",
        "embed embedded embeddings",
        "optimize optimization optimal",
        "probability probabilities probabilistic probable",
        "bias biased biases",
        "focus focused focusing",
        "stable stability stabilize",
        "classify classifier classified classification",
        "determine deterministic",
        "sign signs signed",
        "signal signals",
        "general generalize generally",
        "generate generative generator",
        "ﬁlter filters filtering",
        "converge convergence convergent",
        "class classes",
        "study studies studied",
        "taxi taxis taxied",
        "car",
        "cat",
        "ring",
        "red",
    ]
    rows = [
        (index, word) for index, words in enumerate(families) for word in words.split()
    ]
    stems = spark.createDataFrame(rows, ["family", "term"]).select(
        "family", stem("term")
    )
    pairs = set(collect_rows(stems))
    assert (
        len(pairs) == len({word_stem for _, word_stem in pairs}) == len(families)
    ), sorted(pairs)


def test_stem_groups_partition_the_vocabulary(spark, data_dir):
    groups = defaultdict(list)
    for row in feature_plans.stem_groups(spark, data_dir).collect():
        groups[row.stem].append(row)
    vocabulary = collect_rows(
        feature_plans.fit_vocabulary(spark, data_dir).select("term", "n")
    )
    assert_rows(
        [(row.term, row.n) for rows in groups.values() for row in rows], vocabulary
    )
    for rows in groups.values():
        head_term = min(rows, key=lambda row: (-row.n, row.term)).term
        summary = {(row.head_term, row.group_size, row.group_n) for row in rows}
        assert summary == {(head_term, len(rows), sum(row.n for row in rows))}


def test_merge_stems_maps_variants_to_head_term(spark):
    vocabulary = spark.createDataFrame([("privacy", 5), ("private", 2)], ["term", "n"])
    terms = spark.createDataFrame(
        [(1, "private"), (1, "graph"), (2, None)], ["id", "term"]
    )
    merged = term_reports.merge_stems(terms, term_reports.stem_groups(vocabulary))
    assert_rows(merged, [(1, "privacy"), (1, "graph"), (2, None)])
