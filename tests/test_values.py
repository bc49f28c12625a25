"""Values worked out by hand or published elsewhere. All rows are made up for the test."""

import datetime

import numpy as np
import pytest

from marquee.functions.coerce import truncated_int
from marquee.functions.distributions import kurtosistest_z, skewtest_z
from marquee.plans import modelling


def moments(values):
    x = np.asarray(values, float)
    d = x - x.mean()
    return (d ** 3).mean() / (d ** 2).mean() ** 1.5, (d ** 4).mean() / (d ** 2).mean() ** 2


def test_normality_scores_match_published_examples():
    # Worked examples of the two tests that the omnibus statistic adds up.
    assert skewtest_z(moments([2, 8, 0, 4, 1, 9, 9, 0])[0], 8) == pytest.approx(0.44626385374196975, rel=1e-9)
    assert skewtest_z(moments([1, 2, 3, 4, 5, 6, 7, 8000])[0], 8) == pytest.approx(3.571773510360407, rel=1e-9)
    assert kurtosistest_z(moments(range(20))[1], 20) == pytest.approx(-1.7058104152122062, rel=1e-9)


def test_episode_counts_as_text(spark):
    cases = {"12": 12, "12.0": 12, "12.9": 12, "-3.7": -3, "1e2": 100, "12d": 0, "12f": 0, "nan": 0, "Unknown": 0, "": 0,
             "99999999999": 0, "Infinity": 0, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.n for r in df.select("t", truncated_int("t").alias("n")).collect()} == cases


def test_model_frame_values_and_order(spark):
    day = datetime.date(2001, 5, 6)
    rows = [(1, 7.5, 2, 1, None, 4, day, 99.0, "TV"), (2, 6.0, 0, 3, 1, 0, day, 0.0, "Movie"),
            (3, 5.0, 1, 1, 1, 1, day, 9.0, "TV Special"), (4, 5.0, 1, 1, 1, 1, day, 9.0, "OVA"),
            # Without a score, a date, members or a type a title is left out, and its type is no level.
            (5, None, 1, 1, 1, 1, day, 9.0, "PV"), (6, 5.0, 1, 1, 1, 1, None, 9.0, "ONA"),
            (7, 5.0, 1, 1, 1, 1, day, None, "Music"), (8, 5.0, 1, 1, 1, 1, day, 9.0, None)]
    made = modelling.model_frame(spark.createDataFrame(
        rows, "anime_id long, score double, genre_count int, producer_count int, studio_count int, voice_actor_count int, "
              "start_date date, members double, type string"))
    assert made.feature_names == ["score", "genre_count", "producer_count", "studio_count", "voice_actor_count", "year",
                                  "type_OVA", "type_TV"]
    got = {r.anime_id: (round(r.log_members, 9), r.features) for r in made.frame.collect()}
    log = lambda m: round(float(np.log1p(m)), 9)
    assert got == {1: (log(99), [7.5, 2, 1, 0, 4, 2001, 0, 1]), 2: (0.0, [6, 0, 3, 1, 0, 2001, 0, 0]),
                   3: (log(9), [5, 1, 1, 1, 1, 2001, 0, 0]), 4: (log(9), [5, 1, 1, 1, 1, 2001, 1, 0])}
