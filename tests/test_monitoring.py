"""Cascades and delays against worked-out values; posts and times are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from humeur.plans import monitoring

AT = dt.datetime(2021, 9, 2, 12)


def test_first_delivery_counts(spark):
    rows = [(1, 10, 7, 100, AT, 0.2), (2, 10, 8, 101, AT, 0.9), (3, 11, 7, 100, AT + dt.timedelta(hours=1), 0.4),
            (4, 12, 7, None, AT - dt.timedelta(days=1), 0.6), (5, 13, 8, 2**62 + 1, AT, 1.0)]
    reposts = spark.createDataFrame(rows, "line_no long, id long, original_id long, user_id long, posted timestamp_ntz, "
                                          "prediction double")
    first, second = monitoring.cascades(reposts.repartition(3)).orderBy("original_id").collect()
    assert tuple(first)[:5] == (7, 3, 1, AT - dt.timedelta(days=1), AT + dt.timedelta(hours=1))
    assert first.mean_prediction == pytest.approx(0.4)
    assert tuple(second)[:3] == (8, 1, 1)


def test_percentile_is_the_nearest_rank(spark):
    rng = random.Random(2)
    delays = {h: [rng.choice([-1.5, 0.25, 2.0, 1e6]) + rng.random() for _ in range(n)]
              for h, n in enumerate((1, 3, 19, 20, 21, 400))}
    rows = [(AT + dt.timedelta(hours=h), d) for h, ds in delays.items() for d in ds]
    found = monitoring.delays_by_hour(spark.createDataFrame(rows, "hour timestamp, seconds double").repartition(5))
    got = {r.hour: tuple(r)[1:] for r in found.collect()}
    for h, ds in delays.items():
        want = (len(ds), sum(ds) / len(ds), sorted(ds)[math.ceil(len(ds) * 0.95 - 1e-9) - 1], max(ds))
        assert got[AT + dt.timedelta(hours=h)] == pytest.approx(want)


def test_empty_topic_has_no_hours(spark):
    assert monitoring.delays_by_hour(spark.createDataFrame([], "hour timestamp, seconds double")).count() == 0


def test_word_effects_between_weeks(spark):
    monday = dt.date(2021, 9, 6)
    later = lambda weeks: monday + dt.timedelta(weeks=weeks)
    rows = [(monday, [1, 1, 0, 0]), (monday, [2, 0, 0, 0]), (later(1), [1, 2, 3, 0]), (later(3), [1, 0, 0, 0])]
    weights = spark.createDataFrame([(0, 0.5), (1, 2.0), (2, -1.0)], "word_id int, weight double")
    found = monitoring.weekly_word_effects(spark.createDataFrame(rows, "week date, ids array<int>"), weights)
    got = {(r.week, r.word_id): (r.effect, r.effect_before, r.change) for r in found.collect()}
    # The third week has no week before it with records.
    assert got == {(later(1), 0): (0.5, 1.25, -0.75), (later(1), 1): (2.0, 2.0, 0.0), (later(1), 2): (-1.0, -0.5, -0.5),
                   (later(1), 3): (0.0, 0.0, 0.0)}


def ranks(reposts):
    """The ranks by plain repeated substitution."""
    links = [(b, a) for b, a in reposts if a != b]
    accounts = {x for link in links for x in link}
    given = {b: sum(1 for x, _ in links if x == b) for b in accounts}
    rank = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(300):
        idle = sum(r for b, r in rank.items() if not given[b])
        rank = {a: (0.15 + 0.85 * idle) / len(accounts) + 0.85 * sum(rank[b] / given[b] for b, x in links if x == a)
                for a in accounts}
    return rank


@pytest.mark.parametrize("reposts", [
    [(1, 2)], [(1, 2), (2, 3), (3, 1), (3, 1), (4, 1), (5, 5)], [(i, i + 1) for i in range(8)] + [(7, 2), (1, 6)]])
def test_influence_solves_its_equation(spark, reposts):
    found = monitoring.influence(spark.createDataFrame(reposts, "user_id long, author_id long")).collect()
    assert {r.user_id: r.influence for r in found} == pytest.approx(ranks(reposts), abs=1e-8)
    assert {r.user_id: r.n_reposted for r in found} == {
        a: sum(1 for b, x in reposts if x == a != b) for a in ranks(reposts)}


def test_influence_without_reposts(spark):
    assert monitoring.influence(spark.createDataFrame([], "user_id long, author_id long")).count() == 0
