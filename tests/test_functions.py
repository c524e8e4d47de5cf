"""Column expressions: card weights, stakes, the suspicion rule and text lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitboss.functions import (
    alert_line,
    bet_line,
    cleaned_face,
    count_line,
    face_is_canonical,
    hi_lo_weight,
    is_suspicious,
    stake,
)


def test_card_weights_match_exact_text(spark):
    faces = ["2", "3", "4", "5", "6", "7", "8", "9", "10", "J", "Q", "K", "A", "a", "1", "", None, " 10", "T", "7.0", "k"]
    want = [1, 1, 1, 1, 1, 0, 0, 0, -1, -1, -1, -1, -1, 0, 0, 0, 0, 0, 0, 0, 0]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(faces)], "i int, face string")
    got = [r.w for r in df.orderBy("i").select(hi_lo_weight("face").alias("w")).collect()]
    assert got == want


def test_canonical_faces_and_cleaning(spark):
    rows = [("K", True, "K"), (" k", False, "K"), ("Ｋ", False, "K"), ("１０", False, "10"),
            ("T", False, "T"), (None, False, None), ("7.0", False, "7.0"), ("A ", False, "A")]
    df = spark.createDataFrame([(r[0],) for r in rows], "face string")
    got = df.select(face_is_canonical("face").alias("ok"), cleaned_face("face").alias("c")).collect()
    assert [(g.ok, g.c) for g in got] == [(r[1], r[2]) for r in rows]


def test_stakes_follow_the_counting_rule(spark):
    # count -> stake pairs of the counting rule, boundaries included
    pairs = [(-2, 10), (-1, 10), (0, 10), (4, 10), (5, 10), (6, 12), (15, 30), (16, 32), (17, 34), (18, 36)]
    df = spark.createDataFrame(pairs, "running_count long, want long")
    got = df.select("want", stake("running_count", 10, 5).alias("got")).collect()
    assert all(r.got == r.want for r in got)


def test_suspicion_boundaries(spark):
    # mean 20: at count 9 a bet of 15 is suspicious and 16 is not; at count 11 a bet
    # of 25 is suspicious and 24 is not; at count 10 nothing is
    cases = [(9, 15, True), (9, 16, False), (9, 24, False), (9, 25, False),
             (10, 15, False), (10, 16, False), (10, 24, False), (10, 25, False),
             (11, 15, False), (11, 16, False), (11, 24, False), (11, 25, True)]
    df = spark.createDataFrame(cases, "c long, amount long, want boolean")
    got = df.select(
        "want", is_suspicious(F.col("c"), F.lit(20), F.col("amount"), 10, 5).alias("got")
    ).collect()
    assert all(r.got == r.want for r in got)


def test_printed_lines(spark):
    df = spark.createDataFrame([(1, 10, 0), (2, 18, -2)], "p long, a long, c long")
    got = df.select(count_line("c"), bet_line("p", "a"), alert_line("p")).collect()
    assert list(got[0]) == ["Count: 0", "Player 1 bets 10", "!!!!!!!!!! Player 1 IS CHEATING!!!!!!"]
    assert got[1][0] == "Count: -2"


def test_cards_without_a_table_go_to_the_default_table(spark):
    from pitboss.sources import with_default_table

    df = spark.createDataFrame([(1, None), (2, 5)], "seq long, table_id long")
    assert [r.table_id for r in with_default_table(df).orderBy("seq").collect()] == [1, 5]
    bare = spark.createDataFrame([(1, "K")], "seq long, face string")
    assert with_default_table(bare).first().table_id == 1
