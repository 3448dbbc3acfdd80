"""Book-rating reports against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from ratingkit.plans import books
from tests.oracle import assert_matches_sql

CASES = [
    (books.book_popularity, books.BOOK_POPULARITY_SQL),
    (books.top_rated_books, books.TOP_RATED_BOOKS_SQL),
    (books.uncatalogued_isbns, books.UNCATALOGUED_ISBNS_SQL),
    (books.catalogue_coverage, books.CATALOGUE_COVERAGE_SQL),
    (books.cross_dataset_book_overlap, books.CROSS_DATASET_BOOK_OVERLAP_SQL),
    (books.ratings_by_country, books.RATINGS_BY_COUNTRY_SQL),
    (books.ratings_by_age_band, books.RATINGS_BY_AGE_BAND_SQL),
    (books.reader_activity_histogram, books.READER_ACTIVITY_HISTOGRAM_SQL),
    (books.feedback_kind_summary, books.FEEDBACK_KIND_SUMMARY_SQL),
    (books.enriched_book_ratings, books.ENRICHED_BOOK_RATINGS_SQL),
    (books.reader_book_ratings_matrix, books.READER_BOOK_RATINGS_MATRIX_SQL),
    (books.reader_profiles, books.READER_PROFILES_SQL),
    (books.catalogue_clean, books.CATALOGUE_CLEAN_SQL),
    (books.book_ratings_ingest, books.BOOK_RATINGS_INGEST_SQL),
    (books.book_rating_histogram, books.BOOK_RATING_HISTOGRAM_SQL),
    (books.isbn_repair_candidates, books.ISBN_REPAIR_CANDIDATES_SQL),
    (books.reader_rating_bias, books.READER_RATING_BIAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)
