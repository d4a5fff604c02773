"""Similar, connected and preceding rows against plain computations."""

import random
from fractions import Fraction

import pytest

from kirana.operators.linking import connected
from kirana.operators.running import with_previous
from kirana.operators.similar_sets import meeting_places, sets_that_meet, similar_sets
from kirana.plans import listing_reports, order_feeds, sales_reports
from kirana.plans.sql import reference_sql

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = [listing_reports.listing_lookalikes, order_feeds.link_buyer_accounts, sales_reports.product_price_changes,
        sales_reports.sales_subtotals]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference(spark, request, which, job):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, data_dir))
    assert_same_rows(got, rows_of_duck(duck(data_dir), reference_sql(job.__name__)), job.__name__)


@pytest.mark.parametrize("share", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)])
def test_all_similar_sets_are_found(spark, share):
    rng = random.Random(7)
    sets = {frozenset(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.choice([1, 2, 3, 5, 6, 10, 11]))) for _ in range(250)}
    long = [f"long{i}" for i in range(70)]
    for _ in range(30):
        sets.add(frozenset(rng.sample(long, rng.randint(50, 70))))
    sets = list(sets)
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if i != j and len(a & b) * share.denominator >= len(a | b) * share.numerator}
    got = similar_sets(spark.createDataFrame([(i, sorted(x)) for i, x in enumerate(sets)], "id long, words array<string>"), share)
    rows = [tuple(r) for r in got.select("one", "other").collect()]
    assert len(want) > 20 and len(rows) == len(want) and set(rows) == want


def test_a_common_word_makes_no_pairs(spark):
    """2,000 sets that share one word, and one similar pair among them."""
    sets = [(i, ["common", *[f"w{i}x{k}" for k in range(5)]]) for i in range(2000)]
    sets.append((2000, [*sets[7][1], "more"]))
    got = similar_sets(spark.createDataFrame(sets, "id long, words array<string>"), Fraction(4, 5))
    assert sorted(map(tuple, got.select("one", "other").collect())) == [(7, 2000), (2000, 7)]


def test_few_sets_of_a_family_are_compared(spark):
    """150 made-up titles with 14 words in common and 4 that are frequent elsewhere."""
    rng, shared = random.Random(4), [f"shared{i}" for i in range(14)]
    family = [[*shared, *rng.sample([f"frequent{i}" for i in range(60)], 4)] for _ in range(150)]
    sets = [*enumerate([*family, *[[f"frequent{i % 60}", f"own{i}"] for i in range(9000)]])]
    similar = {(i, j) for j, b in enumerate(family) for i, a in enumerate(family[:j]) if len({*a} & {*b}) * 5 >= len({*a, *b}) * 4}
    met = {tuple(sorted(pair)) for pair in sets_that_meet(
        spark.createDataFrame(sets, "id long, words array<string>"), Fraction(4, 5)).collect()}
    assert len(similar) > 100 and similar <= met
    assert len(met) < 2500  # of 11,175 pairs


def test_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(300, 200), (250, 300), (400, 400)]
    rng = random.Random(2)
    rng.shuffle(links)
    got = {r.id: r.first_id for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 130)} | {300: 200, 250: 200}
    assert {k: v for k, v in got.items() if k != v} == want


def test_previous_value_in_a_group_of_many_ranges(spark):
    rows = [(k, n, None if n % 7 == 0 else n * 10) for k, size in (("big", 500), ("small", 3), (None, 40)) for n in range(size)]
    random.Random(3).shuffle(rows)
    got = with_previous(spark.createDataFrame(rows, "k string, n int, v int"), ["k"], ["n"], "v", "before", partitions=16)
    assert len(rows) == got.count()
    for r in got.collect():
        assert r.before == (None if r.n == 0 or (r.n - 1) % 7 == 0 else (r.n - 1) * 10)


def test_ranges_are_joined_without_a_shuffle(spark):
    """However large the rows are, only one row of each range goes to the others."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = with_previous(spark.range(100).selectExpr("id % 3 AS k", "id AS n"), ["k"], ["n"], "n", "before")
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_copies_of_a_line_change_no_price(spark):
    from kirana.operators.prices import price_changes
    orders = spark.sql("SELECT * FROM VALUES (1L, DATE'2024-01-01'), (2L, DATE'2024-01-02'), (2L, DATE'2024-01-05'), (3L, NULL), "
                       "(4L, DATE'2024-01-03') AS t(order_id, order_date)")
    lines = spark.sql("SELECT product_id, order_id, item_id, CAST(price AS DECIMAL(10,2)) AS unit_price FROM VALUES "
                      "(7L, 1L, 1L, 5), (7L, 1L, 1L, 5), (7L, 2L, 2L, 6), (7L, 2L, 2L, 6), (7L, 2L, 2L, 6), (7L, 3L, 3L, 9), "
                      "(7L, 4L, 4L, 5), (NULL, 1L, 5L, 1), (NULL, 4L, 6L, 2), (NULL, 4L, 6L, 2), (8L, 4L, 7L, NULL), (8L, 4L, 8L, 3) "
                      "AS t(product_id, order_id, item_id, price)")
    got = {(r.product_id, r.order_id, int(r.old_price), int(r.new_price)) for r in price_changes(orders, lines).collect()}
    assert got == {(7, 2, 5, 6), (7, 4, 6, 5), (None, 4, 1, 2)} and price_changes(orders, lines).count() == 3


def test_pairs_in_the_largest_baskets(spark):
    """Made-up baskets, of which some are far larger than the others."""
    from itertools import combinations
    import random
    from kirana.operators.baskets import bought_together
    rng = random.Random(5)
    baskets = [set(rng.sample(range(60), rng.randint(1, 6))) for _ in range(150)] + [set(range(60 - i)) for i in range(6)]
    lines = spark.createDataFrame([(o, p) for o, basket in enumerate(baskets) for p in basket], "order_id long, product_id long")
    products = spark.createDataFrame([(p, f"p{p}") for p in range(59)], "product_id long, product_name string")
    got = {(r.product_a, r.product_b): r.baskets_both for r in bought_together(lines, products, least=5).collect()}
    both = {pair: sum(set(pair) <= b for b in baskets) for pair in combinations(range(59), 2)}
    assert got == {pair: n for pair, n in both.items() if n >= 5}


def test_lines_without_an_order_are_one_basket(spark):
    from kirana.operators.baskets import bought_together
    rows = [(o, p) for o in range(6) for p in (1, 2, 2)] + [(None, 1), (None, 2), (None, 1), (7, None), (8, 3)]
    products = spark.createDataFrame([(p, f"p{p}") for p in (1, 2, 3)], "product_id long, product_name string")
    (pair,) = bought_together(spark.createDataFrame(rows, "order_id long, product_id long"), products).collect()
    assert (pair.product_a, pair.product_b, pair.baskets_a, pair.baskets_b, pair.baskets_both) == (1, 2, 7, 7, 6)
    assert pair.lift == 6 * 9 / 49


def test_baskets_are_shuffled_few_times(spark, small_dir):
    plan = sales_reports.products_bought_together(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") <= 22


def test_only_similar_titles_meet():
    share = Fraction(4, 5)
    six = {(size, other, words) for size, other, words in meeting_places(list("abcdef"), share)}
    seven = {(other, size, words) for size, other, words in meeting_places(list("abcdxyz"), share)}
    larger = {(other, size, words) for size, other, words in meeting_places(list("abcdefz"), share)}
    assert six and not six & seven
    assert len(six & larger) == 1
