"""Edge vectors for the column rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwright.functions import catalog as rules
from shelfwright.functions import text
from shelfwright.functions.urls import host_in_domain, listing_page_no, url_key


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, values, fn, ddl="v string"):
    df = one_column(spark, values, ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_price(spark):
    values = ["1.250.000₫", "19,99€", "$19.99", "$1,299.99", "Free", "", None, "1,2,3", "٣٤", "0,00", "Free to Play"]
    got = apply(spark, values, rules.parse_price)
    assert got[:4] == [1250000.0, 19.99, 1999.0, pytest.approx(1.29999)]
    assert got[4:] == [None, None, None, None, None, 0.0, None]


def test_strip_and_join_nodes(spark):
    assert apply(spark, ["  a ", "\x1c b 　", None, "\t\n"], text.strip_text) == ["a", "b", None, ""]
    df = spark.createDataFrame([([" a ", "\n", "b  c"],), ([],), (None,)], "v array<string>")
    got = [r[0] for r in df.select(text.join_text_nodes(F.col("v"))).collect()]
    assert got == ["a b  c", "", ""]


def test_requirement_line_pickers(spark):
    df = spark.createDataFrame(
        [(["2 GB VRAM", "8 GB RAM"],), (["8 gb ram"],), (["SSD Storage", "9 GB available space"],),
         (["9 GB HD space"],), (["Intel Core i5"],), (["Intel Core™ i5"],), (["AMD Ryzen 5"],), ([],)],
        "v array<string>",
    )
    rows = df.select(
        text.first_ram_line(F.col("v")), text.first_storage_line(F.col("v")), text.first_cpu_line(F.col("v"))
    ).collect()
    assert rows[0][0] == "2 GB VRAM" and rows[1][0] is None
    assert rows[2][1] == "SSD Storage" and rows[3][1] is None
    assert rows[4][2] == "Intel Core i5" and rows[5][2] is None and rows[6][2] is None
    assert tuple(rows[7]) == (None, None, None)


def test_scrub_text(spark):
    got = apply(spark, ["Pokémon™: X", "A & B", "株式会社", None, "a\tb\x0b"], text.scrub_text)
    assert got == ["Pokmon X", "A  B", "", None, "a\tb\x0b"]
    twice = apply(spark, ["Pokémon™: X"], lambda c: text.scrub_text(text.scrub_text(c)))
    assert twice == ["Pokmon X"]


def test_has_content(spark):
    assert apply(spark, [None, "   ", "", "\t", "x"], text.has_content) == [False, False, False, True, True]


def test_cpu_rules(spark):
    values = ["Intel Core i5 (3 GHz) or better", None, "Core i7 or Core i3", "Core i7 (or Core i3)", "CORE I9", "AMD FX"]
    cleaned = apply(spark, values, rules.clean_cpu_text)
    assert cleaned[0] == "Intel Ce i5" and cleaned[1] == ""
    tiers = apply(spark, values, lambda c: rules.cpu_tier(rules.clean_cpu_text(c)))
    assert tiers == ["Intel Core i5", "Intel Core i5", "Intel Core i3", "Intel Core i7", "Intel Core i9", "Intel Core i5"]


def test_review_bucket(spark):
    values = ["Mix", "1 user reviews", "9 user reviews", "10 user reviews", "1 user review", "mix", None, "Mix\n", " Mix"]
    assert apply(spark, values, rules.review_bucket) == [
        "Mixed", "Mixed", "Mixed", "10 user reviews", "1 user review", "mix", None, "Mix\n", " Mix"
    ]


def test_release_dates(spark):
    values = ["5 Mar, 2020", "05 mar, 2020", "Mar 5, 2020", "31 Feb, 2020", "Coming soon", "", "5 March, 2020",
              " 5 Mar, 2020", "5 Mar, 2020\n", None, "5 Mar, 20"]
    days = apply(spark, values, rules.parse_release_day)
    assert days[:2] == [dt.date(2020, 3, 5)] * 2
    assert days[2:] == [None] * 9
    assert apply(spark, values[:1], lambda c: rules.format_release_date(rules.parse_release_day(c))) == ["05/03/2020"]


def test_sizes_and_bounds(spark):
    values = ["16 GB RAM", "1.5 GB RAM", "DDR4 32 GB RAM", "512 MB RAM", "Some RAM", None]
    assert apply(spark, values, rules.first_number) == [16.0, 1.0, 4.0, 512.0, None, None]
    df = spark.createDataFrame([(16.0, 500.0), (17.0, 1.0), (1.0, 501.0), (None, 1.0)], "ram float, rom float")
    got = [r[0] for r in df.select(rules.within_bounds(F.col("ram"), F.col("rom"))).collect()]
    assert got == [True, False, False, False]


def test_sequence_ids(spark):
    df = spark.createDataFrame(
        [("Halo", 0), ("", 5), (None, 1), ("Halo", 8589934592), ("A", 11), ("A1", 1)], "t string, s long"
    )
    got = [r[0] for r in df.select(rules.sequence_id(F.col("t"), F.col("s"))).collect()]
    assert got == ["Ha0", "5", None, "8589934592", "A11", "A11"]


def test_url_rules(spark):
    links = ["https://example.com/p?a=1&b=2", "https://EXAMPLE.com/p?b=2&a=1#x", "https://example.com/p?a=2",
             "https://m.example.com/x", "https://badexample.com/x", None]
    keys = apply(spark, links, url_key)
    assert keys[0] == keys[1] != keys[2]
    assert keys[5] is None
    inside = apply(spark, links, lambda c: host_in_domain(c, F.lit("example.com")))
    assert inside == [True, True, True, True, False, False]
    pages = apply(
        spark,
        ["https://store.gamemart.test/search/?filter=topsellers&page=3",
         "https://STORE.gamemart.test/search/?page=7&filter=topsellers",
         "https://store.gamemart.test/search/?filter=topsellers&page=0",
         "https://store.gamemart.test/search/?filter=new&page=2",
         "https://store.gamemart.test/app/3/"],
        listing_page_no,
    )
    assert pages == [3, 7, None, None, None]


def test_record_filters_and_fill_rules(spark):
    from shelfwright.operators import filters

    rows = [
        ("r", "cpu", "rom", "ram", None, 5.0),
        ("r", "cpu", "rom", "ram", 9.0, None),
        ("r", "cpu", "rom", "ram", None, 0.0),
        ("r", "cpu", "rom", "ram", None, None),
        ("", "cpu", "rom", "ram", 1.0, 1.0),
        ("r", None, "rom", "ram", 1.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows,
        "review_summary string, minimum_cpu string, minimum_rom string, minimum_ram string, "
        "orig double, final double",
    ).select(
        "*",
        rules.fill_original_price(F.col("orig"), F.col("final")).alias("final_price_number_original"),
        F.col("final").alias("final_price_number_discount"),
    )
    complete = filters.require_fields(df)
    assert complete.count() == 4
    priced = filters.require_any_price(complete).select("final_price_number_original", "final_price_number_discount")
    assert sorted(map(tuple, priced.collect()), key=repr) == sorted([(5.0, 5.0), (9.0, None), (0.0, 0.0)], key=repr)
    sizes = spark.createDataFrame([(500.0, 16.0), (501.0, 1.0), (None, 1.0), (1.0, 17.0)], "minimum_rom_GB float, minimum_ram_GB float")
    assert filters.bound_ram(filters.bound_storage(sizes)).count() == 1
    assert apply(spark, [None, "Mostly Positive"], rules.default_review) == ["Mix", "Mostly Positive"]
