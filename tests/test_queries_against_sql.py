"""Test every query that has a SQL equivalent against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.plans import (
    bayes,
    bayes_sql,
    features,
    features_sql,
    files,
    files_sql,
    profile,
    profile_sql,
    saved_topics,
    saved_topics_sql,
    streams,
    streams_sql,
    tagging,
    tagging_sql,
    text,
    text_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    files.csv_scan_typed: files_sql.PAPER_RECORDS,
    files.csv_scan_inferred: files_sql.AUTHOR_RECORDS,
    files.csv_file_audit: files_sql.FILE_AUDIT,
    files.csv_sink: files_sql.WRITTEN_PAPERS,
    files.paper_catalog_upsert: files_sql.CATALOG,
    files.corpus_profile_job: files_sql.CORPUS_PROFILE,
    profile.null_profile: profile_sql.NULL_PROFILE,
    profile.fill_nulls: profile_sql.FILLED_AUTHORS,
    profile.drop_nulls_subset: profile_sql.PAPERS_WITH_BODY,
    profile.drop_nulls_any: profile_sql.COMPLETE_AUTHORSHIPS,
    profile.concat_columns: profile_sql.AUTHORS_WITH_FULL_NAME,
    profile.project_rename: profile_sql.PAPER_LISTING,
    profile.clean_papers: profile_sql.CLEAN_PAPERS,
    profile.clean_authors: profile_sql.CLEAN_AUTHORS,
    profile.head_sample: profile_sql.FIRST_PAPERS,
    profile.materialize: profile_sql.CLEAN_PAPERS,
    profile.papers_per_year: profile_sql.PAPERS_PER_YEAR,
    profile.count_by_key: profile_sql.AUTHORSHIPS_PER_INSTITUTION,
    profile.top_institutions: profile_sql.TOP_INSTITUTIONS,
    profile.top_authors: profile_sql.TOP_AUTHORS,
    profile.top_groups: profile_sql.TOP_INSTITUTIONS_BY_DISTINCT_PAPERS,
    profile.top_groups_multikey: profile_sql.TOP_AUTHORS_BY_DISTINCT_PAPERS,
    profile.top_institutions_per_year: profile_sql.TOP_INSTITUTIONS_PER_YEAR,
    profile.source_id_check: profile_sql.SOURCE_ID_PROBLEMS,
    text.assemble_documents: text_sql.DOCUMENTS,
    text.tokenize: text_sql.PAPER_TOKENS,
    text.lemmatize: text_sql.PAPER_LEMMAS,
    text.collect_tokens: text_sql.LETTER_ONLY_LEMMAS,
    text.normalize_tokens: text_sql.NORMALIZED_REVIEWS,
    text.remove_stopwords: text_sql.REVIEWS_WITHOUT_STOP_WORDS,
    text.dedupe_tokens: text_sql.DISTINCT_REVIEW_TOKENS,
    text.prepare_text: text_sql.PAPER_TERMS,
    text.materialize_prepared_corpus: text_sql.CORPUS_SIZE_PER_YEAR,
    text.stop_word_candidates: text_sql.STOP_WORD_CANDIDATES,
    features.fit_vocabulary: features_sql.VOCABULARY,
    features.bigram_vocabulary: features_sql.BIGRAM_VOCABULARY,
    features.term_frequency: features_sql.TERM_VECTORS,
    features.fit_idf: features_sql.IDF,
    features.tfidf: features_sql.TFIDF,
    features.paper_keywords: features_sql.KEYWORDS,
    features.word_cloud_per_year: features_sql.WORD_CLOUDS,
    features.vocabulary_coverage: features_sql.VOCABULARY_COVERAGE,
    saved_topics.topic_top_words: saved_topics_sql.TOP_WORDS,
    saved_topics.topic_table_export: saved_topics_sql.TOPIC_TABLE,
    saved_topics.topic_term_lookup: saved_topics_sql.TOPIC_TERM_USAGE,
    saved_topics.topic_coherence: saved_topics_sql.COHERENCE,
    bayes.nb_language_holdout: bayes_sql.HELD_OUT_LANGUAGES,
    bayes.naive_bayes_job: bayes_sql.UNLABELLED_PREDICTIONS,
    bayes.binary_naive_bayes_job: bayes_sql.BINARY_UNLABELLED_PREDICTIONS,
    bayes.nb_predict: bayes_sql.ALL_PREDICTIONS,
    bayes.binary_nb_predict: bayes_sql.BINARY_ALL_PREDICTIONS,
    bayes.nb_class_priors: bayes_sql.CLASS_PRIORS,
    bayes.nb_denominators: bayes_sql.DENOMINATORS,
    bayes.nb_vocabulary: bayes_sql.VOCABULARY,
    bayes.nb_train: bayes_sql.MODEL,
    bayes.binary_nb_train: bayes_sql.BINARY_MODEL,
    bayes.nb_class_term_counts: bayes_sql.CLASS_TERM_COUNTS,
    bayes.smoothed_count_grid: bayes_sql.SMOOTHED_COUNTS,
    bayes.nb_log_likelihood: bayes_sql.LOG_LIKELIHOODS,
    bayes.known_tokens: bayes_sql.KNOWN_TOKENS,
    bayes.nb_score: bayes_sql.CLASS_SCORES,
    bayes.nb_informative_terms: bayes_sql.INFORMATIVE_TERMS,
    bayes.nb_model_update: bayes_sql.STORED_TERM_COUNTS,
    bayes.nb_cross_validation: bayes_sql.CROSS_VALIDATION,
    bayes.nb_monthly_backtest: bayes_sql.MONTHLY_BACKTEST,
    bayes.nb_variant_comparison: bayes_sql.VARIANT_COMPARISON,
    bayes.film_sentiment: bayes_sql.FILM_SENTIMENT,
    bayes.nb_paper_year: bayes_sql.PAPER_YEARS,
    tagging.hmm_emission_lattice: tagging_sql.EMISSION_LATTICE,
    tagging.hmm_train_supervised: tagging_sql.SUPERVISED_ESTIMATES,
    streams.stream_csv_ingest: streams_sql.INGESTED_PAPERS,
    streams.stream_institution_counts: profile_sql.INSTITUTION_COUNTS,
    streams.stream_term_statistics: streams_sql.TERM_STATISTICS,
    streams.stream_nb_classify: streams_sql.REVIEW_PREDICTIONS,
    streams.stream_daily_sentiment: streams_sql.DAILY_SENTIMENT,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_matches_sql(results[query].result(), REFERENCE_SQL[query], data_dir)
