"""Property tests: idempotent scrubbing and stripping, url-key invariances,
the split tables joining back, and rules that hold with ANSI mode off."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.functions import catalog as rules
from shelfwright.functions.text import scrub_text, strip_text
from shelfwright.functions.urls import url_key
from shelfwright.plans.catalog import clean_catalog, split_catalog
from shelfwright.sources.tables import read_game_docs

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_scrub_and_strip_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(scrub_text(F.col("v")).alias("s"), strip_text(F.col("v")).alias("t"))
    twice = once.select(scrub_text(F.col("s")).alias("s"), strip_text(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()
    for (s, t), v in zip(once.collect(), values):
        assert all(c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r") for c in s)
        assert t == v.strip()


ARG = st.tuples(st.text("abcxyz_", min_size=1, max_size=4), st.text("0123abc", max_size=4))


@settings(max_examples=25, deadline=None)
@given(st.lists(ARG, min_size=1, max_size=5, unique_by=lambda a: a[0]), st.text("abc", max_size=3), st.randoms())
def test_url_key_ignores_fragment_order_and_host_case(spark, args, fragment, rnd):
    query = "&".join(f"{k}={v}" for k, v in args)
    shuffled = list(args)
    rnd.shuffle(shuffled)
    other = "&".join(f"{k}={v}" for k, v in shuffled)
    a = f"https://Store.Example.test/app/1/Name/?{query}"
    b = f"https://store.example.TEST/app/1/Name/?{other}#{fragment}"
    c = f"https://store.example.test/app/1/name/?{query}"
    df = spark.createDataFrame([(a,), (b,), (c,)], "u string")
    keys = [r[0] for r in df.select(url_key(F.col("u"))).collect()]
    assert keys[0] == keys[1]
    assert keys[0] != keys[2]


def test_split_tables_are_projections_of_the_clean_table(spark, tables):
    from shelfwright.schemas import CATALOG_TABLES

    clean = clean_catalog(read_game_docs(spark, tables)).checkpoint()
    parts = split_catalog(clean)
    for name, cols in CATALOG_TABLES.items():
        got = sorted(map(repr, map(tuple, parts[name].collect())))
        want = sorted(map(repr, map(tuple, clean.select(*cols).collect())))
        assert got == want, name


@pytest.fixture()
def ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", "true")


def test_rules_with_ansi_off(ansi_off):
    spark = ansi_off
    df = spark.createDataFrame(
        [("1.250.000₫", "5 Mar, 2020", "16 GB RAM"), ("1,2,3", "31 Feb, 2020", "Some RAM"), (None, "", None)],
        "p string, d string, r string",
    )
    got = df.select(
        rules.parse_price(F.col("p")), rules.format_release_date(rules.parse_release_day(F.col("d"))),
        rules.first_number(F.col("r")),
    ).collect()
    assert [tuple(r) for r in got] == [(1250000.0, "05/03/2020", 16.0), (None, None, None), (None, None, None)]


def test_random_partitionings_keep_ids(spark, tables):
    docs = read_game_docs(spark, tables)
    base = sorted(tuple(r) for r in clean_catalog(docs).select("game_id", "publisher_id").collect())
    n = random.Random(3).randint(2, 12)
    again = sorted(tuple(r) for r in clean_catalog(docs.repartition(n, "name")).select("game_id", "publisher_id").collect())
    assert base == again
