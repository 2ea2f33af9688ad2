"""Bounded choices of rows."""

from shelfwright.llm.groups import bounded_choice


def test_choice_does_not_depend_on_the_layout(spark):
    rows = spark.range(60_000).selectExpr("id", "id % 7 as other")
    chosen = [{r.id for r in bounded_choice(t, ["id"], 5000).collect()} for t in (rows, rows.repartition(13), rows.orderBy("other").coalesce(1))]
    assert chosen[0] == chosen[1] == chosen[2] and 4000 < len(chosen[0]) <= 5000


def test_few_rows_are_all_chosen_and_repeated_ones_stay_bounded(spark):
    assert bounded_choice(spark.range(50), ["id"], 50).count() == 50
    assert bounded_choice(spark.range(0), ["id"], 50).count() == 0
    same = spark.range(3000).selectExpr("1 as id")
    assert bounded_choice(same, ["id"], 100).count() <= 100
