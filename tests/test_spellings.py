"""Name lookups give the same matches however Spark joins them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.functions.collation import (attach_matches, index_names,
                                         names_equal, plain_name)


@pytest.mark.parametrize("limit", ["10m", "10", "-1"])
def test_lookup_ignores_case_and_accents_at_any_size_limit(spark, limit):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, limit)
    try:
        raw = spark.createDataFrame(
            [(1, "VALDORA"), (2, "Valdóra"), (3, " Valdóra"), (4, None),
             (5, "twin")], "seq int, place string")
        places = spark.createDataFrame(
            [(7, "Valdóra"), (9, "Twin"), (8, "TWIN")], "id int, name string")
        found = attach_matches(raw, [("place", places, "name", "id", "p")])
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert ("broadcast" in plan) == (limit == "10m")
        assert sorted((row.seq, row.p_matches, row.p_id)
                      for row in found.collect()) == [
            (1, 1, 7), (2, 1, 7), (3, 0, None), (4, 0, None), (5, 2, 8)]
    finally:
        spark.conf.set(key, before)


def test_plain_names_are_equal_exactly_where_the_collation_says_so(spark):
    names = ["Asa", "Åsa", "Åsa", "ASA ", "Asa ", "Strasse", "Straße",
             "Ægir", "aegir", "Łódź", "lodz", "O'Neil", "O’Neil", "ONeil",
             "Ωmega", "omega", "Ǆ", "dž", "", "a\tb", "a b", "x​y", "xy",
             "ﬁn", "fin", "Иван", "иван"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    pairs = (rows.select("name", plain_name("name").alias("plain"))
             .crossJoin(rows.select(F.col("name").alias("other"),
                                    plain_name("name").alias("other_plain"))))
    wrong = pairs.where((F.col("plain") == F.col("other_plain"))
                        != names_equal("name", "other"))
    assert wrong.collect() == []
    found = attach_matches(rows, [("name", rows.withColumn("id", F.lit(1)),
                                   "name", "id", "n")])
    expected = {r.name: r.n for r in pairs.where(names_equal("name", "other"))
                .groupBy("name").agg(F.count("*").alias("n")).collect()}
    assert {r.name: r.n_matches for r in found.collect()} == expected


def test_plain_names_meet_no_collated_join(spark):
    names = spark.createDataFrame([("Åsa",), ("BO",)], "name string")
    index = index_names([("name", names.withColumn("id", F.lit(1)), "name",
                          "id", "n")])
    assert index.all_plain
    assert {r["_dim_key"] for r in index.rows.collect()} == {"asa", "bo"}
