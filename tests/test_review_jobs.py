"""Review jobs against their reference SQL."""

import os

import pytest

from lyricguard.plans import review_jobs as J
from lyricguard.plans import review_sql as S
from tests.oracle import assert_same_rows

CASES = [(J.label_review_queue, S.LABEL_REVIEW_QUEUE_SQL), (J.model_errors_by_genre, S.MODEL_ERRORS_BY_GENRE_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(job(spark, folder), folder, sql)


def test_genres_are_told_apart_by_name_only(spark):
    frame = spark.createDataFrame([(" Rock,pop ,ROCK,",), (" , ",), (None,)], "genre string")
    assert [sorted(row[0]) for row in frame.select(J.genre_list("genre")).collect()] == [["pop", "rock"], [""], [""]]
