"""Every job against its DuckDB statement, on the smallest tables and the dirty copy."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, data_dir
from textgraph.plans import classify_jobs as cj
from textgraph.plans import classify_sql as cq
from textgraph.plans import entity_jobs as ej
from textgraph.plans import entity_sql as eq
from textgraph.plans import graph_jobs as gj
from textgraph.plans import graph_sql as gq
from textgraph.plans import search_jobs as sj
from textgraph.plans import search_sql as sq
from textgraph.plans import stored_search as ss

CHECKS = [
    (ss.search_stored_index_job, ss.CHANGED_CORPUS_HITS_SQL),
    (sj.query_term_coverage_job, sq.QUERY_TERM_COVERAGE_SQL),
    (sj.search_movie_plots_job, sq.SEARCH_HITS_SQL),
    (sj.search_block_index_job, sq.SEARCH_HITS_SQL),
    (sj.build_search_index_job, sq.SEARCH_INDEX_SQL),
    (sj.search_report_job, sq.SEARCH_REPORT_SQL),
    (sj.index_terms_job, sq.INDEX_TERMS_SQL),
    (sj.corpus_size_job, sq.CORPUS_SIZE_SQL),
    (sj.term_frequency_job, sq.TERM_FREQUENCY_SQL),
    (sj.document_frequency_job, sq.DOCUMENT_FREQUENCY_SQL),
    (sj.inverse_document_frequency_job, sq.INVERSE_DOCUMENT_FREQUENCY_SQL),
    (sj.tfidf_weights_job, sq.TFIDF_WEIGHTS_SQL),
    (sj.normalize_vectors_job, sq.NORMALIZED_VECTORS_SQL),
    (sj.document_vectors_job, sq.DOCUMENT_VECTORS_SQL),
    (sj.document_keywords_job, sq.DOCUMENT_KEYWORDS_SQL),
    (sj.similar_plots_job, sq.SIMILAR_DOCUMENTS_SQL),
    (cj.find_mislabelled_messages_job, cq.DOUBTFUL_LABELS_SQL),
    (cj.spam_cutoff_curve_job, cq.CUTOFF_CURVE_SQL),
    (gj.evaluate_recommendations_job, gq.RECOMMENDATION_QUALITY_SQL),
    (sj.search_plot_phrases_job, sq.PHRASE_HITS_SQL),
    (ej.merge_entity_names_job, eq.MERGED_NAMES_SQL),
    (ej.learn_abbreviations_job, eq.ABBREVIATIONS_SQL),
    (sj.load_plot_corpus_job, sq.PLOT_CORPUS_STATUS_SQL),
    (sj.load_title_lookup_job, sq.TITLE_LOOKUP_SQL),
    (sj.load_query_batch_job, sq.QUERY_TERMS_SQL),
    (sj.query_vectors_job, sq.QUERY_VECTORS_SQL),
    (sj.route_queries_job, sq.QUERY_ROUTES_SQL),
    (sj.single_term_scores_job, sq.SINGLE_TERM_SCORES_SQL),
    (sj.cosine_scores_job, sq.COSINE_SCORES_SQL),
    (sj.top_term_hits_job, sq.TOP_TERM_HITS_SQL),
    (sj.top_cosine_hits_job, sq.TOP_COSINE_HITS_SQL),
    (sj.top_cosine_hits_padded_job, sq.TOP_COSINE_HITS_PADDED_SQL),
    (sj.attach_titles_job, sq.TITLED_HITS_SQL),
    (sj.unmatched_queries_job, sq.UNMATCHED_QUERIES_SQL),
    (sj.approx_top_terms_job, sq.WIDEST_TERMS_SQL),
    (ej.count_named_entities_job, eq.RANKED_ENTITIES_SQL),
    (ej.load_book_lines_job, eq.BOOK_SIZES_SQL),
    (ej.split_words_job, eq.WORDS_SQL),
    (ej.reassemble_book_text_job, eq.BOOK_TEXT_SQL),
    (ej.split_sentences_job, eq.SENTENCES_SQL),
    (ej.tokenize_words_job, eq.TOKENS_SQL),
    (ej.tag_tokens_job, eq.TAGGED_TOKENS_SQL),
    (ej.chunk_entities_job, eq.ENTITY_CHUNKS_SQL),
    (ej.extract_entities_job, eq.ENTITY_MENTIONS_SQL),
    (ej.entity_counts_per_book_job, eq.ENTITIES_PER_BOOK_SQL),
    (ej.approx_entity_counts_job, eq.FREQUENT_ENTITIES_SQL),
    (ej.count_entities_by_type_job, eq.ENTITIES_BY_TYPE_SQL),
    (ej.entity_cooccurrence_job, eq.ENTITY_PAIRS_SQL),
    (sj.predict_movie_genres_job, sq.PREDICTED_GENRES_SQL),
    (sj.suggest_query_corrections_job, sq.QUERY_CORRECTIONS_SQL),
    (gj.recommend_friends_all_job, gq.RECOMMENDATIONS_SQL),
    (gj.recommend_friends_sampled_job, gq.SAMPLED_RECOMMENDATION_LISTS_SQL),
    (gj.recommendation_lists_job, gq.RECOMMENDATION_LISTS_SQL),
    (gj.parse_friend_lists_job, gq.PARSED_FRIENDS_SQL),
    (gj.explode_friend_edges_job, gq.EDGES_SQL),
    (gj.sample_users_job, gq.SAMPLED_USERS_SQL),
    (gj.two_hop_paths_job, gq.TWO_HOP_PATHS_SQL),
    (gj.reverse_adjacency_job, gq.REVERSE_ADJACENCY_SQL),
    (gj.mutual_counts_job, gq.MUTUAL_COUNTS_SQL),
    (gj.exclude_friends_job, gq.OPEN_MUTUAL_COUNTS_SQL),
    (gj.mutual_friend_lists_job, gq.MUTUAL_FRIEND_LISTS_SQL),
    (gj.most_listed_users_job, gq.MOST_LISTED_SQL),
    (gj.validate_friend_lists_job, gq.FRIEND_LIST_ISSUES_SQL),
    (cj.classify_sms_job, cq.CLASSIFIED_MESSAGES_SQL),
    (cj.prepare_sms_examples_job, cq.PREPARED_EXAMPLES_SQL),
    (cj.train_nb_model_job, cq.NB_MODEL_SQL),
    (cj.sms_accuracy_job, cq.HOLDOUT_ACCURACY_SQL),
    (cj.load_sms_messages_job, cq.MESSAGE_STATUS_SQL),
    (cj.index_labels_job, cq.LABEL_INDEX_SQL),
    (cj.regex_tokenize_job, cq.MESSAGE_TOKENS_SQL),
    (cj.remove_stop_words_job, cq.MESSAGE_TERMS_SQL),
    (cj.train_test_split_job, cq.TRAIN_TEST_SPLIT_SQL),
    (cj.assign_row_ids_job, cq.TEST_ROW_IDS_SQL),
    (cj.filter_examples_job, cq.FILTER_REASONS_SQL),
    (cj.class_priors_job, cq.CLASS_PRIORS_SQL),
    (cj.vocabulary_job, cq.VOCABULARY_SQL),
    (cj.class_term_counts_job, cq.CLASS_TERM_COUNTS_SQL),
    (cj.explode_labeled_terms_job, cq.LABELED_TERMS_SQL),
    (cj.inverted_index_job, cq.TEST_INVERTED_INDEX_SQL),
    (cj.nb_scores_job, cq.NB_SCORES_SQL),
    (cj.nb_predict_job, cq.NB_PREDICTIONS_SQL),
    (cj.confusion_matrix_job, cq.CONFUSION_MATRIX_SQL),
    (cj.classify_sms_textbook_job, cq.TEXTBOOK_CLASSIFIED_MESSAGES_SQL),
    (cj.top_class_terms_job, cq.TOP_CLASS_TERMS_SQL),
    (cj.score_sms_with_model_job, cq.SCORED_MESSAGES_SQL),
    (cj.nb_alpha_sweep_job, cq.SMOOTHING_SWEEP_SQL),
    (cj.nb_cross_validation_job, cq.CROSS_VALIDATION_SQL),
]

# Jobs whose results depend most on dirty rows: repeated keys, nulls, odd labels.
DIRTY = {
    sj.search_movie_plots_job,
    sj.load_plot_corpus_job,
    sj.load_title_lookup_job,
    ej.count_named_entities_job,
    ej.load_book_lines_job,
    gj.recommend_friends_all_job,
    gj.parse_friend_lists_job,
    gj.validate_friend_lists_job,
    cj.classify_sms_job,
    cj.filter_examples_job,
    cj.load_sms_messages_job,
}


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_matches_sql_on_small_tables(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize(
    "job,sql",
    [c for c in CHECKS if c[0] in DIRTY],
    ids=[j.__name__ for j, _ in CHECKS if j in DIRTY],
)
def test_matches_sql_on_dirty_tables(spark, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    assert_same(job(spark, folder), sql, folder)
