"""Churn scores against what the log shows for the dates after the cut-off."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logmart.operators import churn
from logmart.sources import schemas, tables
from logmart.sources.workspace import Workspace

from .conftest import data_root


@pytest.mark.parametrize("cut", ["2024-01-31", "2023-12-20"])
def test_scores_rank_and_match_the_share_that_stayed_away(spark, cut):
    log = tables.read_event_log(spark, tables.table_path(os.path.join(data_root(), "sf0.1"), "event_log"))
    with Workspace(spark) as work:
        scores = {r[0]: r[1] for r in churn.churn_scores(log, cut, work).collect()}
        # Later events must not matter.
        later = log.where(F.col("event_timestamp") < F.lit(dt.datetime.fromisoformat(cut + "T15:00:00+00:00")))
        assert {r[0]: r[1] for r in churn.churn_scores(later, cut, work).collect()} == pytest.approx(scores)
    away = {r[0]: r[1] for r in churn.outcomes(log, cut).collect()}
    assert set(scores) == set(away) and all(0 <= s <= 1 for s in scores.values())
    ranked = sorted(scores, key=scores.get)
    gone = [i for i, user in enumerate(ranked, 1) if away[user]]
    pairs = len(gone) * (len(ranked) - len(gone))
    assert (sum(gone) - len(gone) * (len(gone) + 1) / 2) / pairs >= 0.65
    assert abs(sum(scores.values()) / len(scores) - len(gone) / len(ranked)) <= 0.15


def test_scores_without_a_past_to_learn_from(spark):
    at = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(at, "e", u, "iOS", None, None, at) for u in ("a", "b", None)], schemas.EVENT_LOG)
    with Workspace(spark) as work:
        assert sorted(map(tuple, churn.churn_scores(log, "2024-01-31", work).collect())) == [("a", 0.5), ("b", 0.5)]
        assert churn.churn_scores(log.limit(0), "2024-01-31", work).count() == 0
