"""Tests comparing sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from offermill.operators import sketches
from offermill.plans import estimates
from offermill.plans.common_sql import DECODED_MESSAGES, MART_LINKS
from offermill.plans.pictures_sql import LIST_ORPHAN_PICTURES
from tests.builders import collect_sorted
from tests.snapshots import create_duckdb_connection


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


@pytest.fixture(params=["medium", "awkward"])
def folder(request, snapshots):
    return snapshots[request.param]


@pytest.fixture
def exact(folder):
    with create_duckdb_connection(folder) as connection:
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture
def many_pictures(spark):
    """Return 3 groups of 100,000 distinct image names, too many for a sketch to store exactly."""
    return spark.range(300_000).selectExpr(
        "id % 3 AS category_id",
        "id % 3 * 1000 AS batch_id",
        "array(md5(string(id))) AS image_paths",
    )


def test_distinct_image_estimates_are_within_tolerance(spark, folder, exact):
    counts = exact(f"""WITH {MART_LINKS}
        SELECT category_id, count(image_name), count(DISTINCT image_name)
        FROM (SELECT DISTINCT category_id FROM price_mart) LEFT JOIN links USING (category_id)
        GROUP BY ROLLUP (category_id) ORDER BY 1""")
    actual = collect_sorted(
        estimates.approx_distinct_pictures(spark, folder).drop("scope")
    )
    assert actual == [
        (category, n, approx_count(n_distinct)) for category, n, n_distinct in counts
    ]


def test_distinct_estimate_ignores_duplicates_and_row_order(many_pictures):
    baseline = collect_sorted(
        sketches.estimate_distinct_pictures(many_pictures), "approx_pictures"
    )
    with_duplicates_df = sketches.estimate_distinct_pictures(
        many_pictures.union(many_pictures).repartition(5)
    )
    assert collect_sorted(with_duplicates_df, "approx_pictures") == baseline
    assert baseline == [
        (approx_count(n),) for n in (100_000, 100_000, 100_000, 300_000)
    ]


def test_image_growth_estimates_are_within_tolerance(spark, folder, exact):
    batches = exact("""SELECT batch_id, flatten(list(coalesce(image_paths, [])))
        FROM batch_rows GROUP BY 1 ORDER BY 1""")
    seen, expected = set(), []
    for batch_id, image_paths in batches:
        names = [name for name in image_paths if name is not None]
        seen.update(names)
        expected.append(
            (
                batch_id,
                len(names),
                approx_count(len(set(names))),
                approx_count(len(seen)),
            )
        )
    assert collect_sorted(estimates.approx_picture_growth(spark, folder)) == expected


def test_image_growth_accumulates_across_batch_ranges(many_pictures):
    growth_df = sketches.estimate_picture_growth(
        sketches.build_batch_picture_sketches(many_pictures)
    )
    cumulative_counts = collect_sorted(growth_df, "batch_id", "approx_pictures_so_far")
    assert cumulative_counts == [
        (n * 1000, approx_count((n + 1) * 100_000)) for n in range(3)
    ]


def test_price_quantiles_are_within_rank_error(spark, folder, exact):
    categories = exact("""
        SELECT category_id, list(price ORDER BY price), list(delivery_days ORDER BY delivery_days)
        FROM price_mart GROUP BY 1 ORDER BY 1""")
    actual = collect_sorted(estimates.approx_price_quantiles(spark, folder))
    for row, (category, prices, days) in zip(actual, categories, strict=True):
        assert row[:2] == (category, len(prices))
        for value, quantile, values in zip(
            row[2:], (0.05, 0.5, 0.95, 0.95), [prices] * 3 + [days]
        ):
            assert value in values
            assert bisect_left(values, value) <= math.ceil(
                (quantile + 0.01) * len(values)
            )
            assert bisect_right(values, value) >= math.floor(
                (quantile - 0.01) * len(values)
            )


def test_frequent_image_estimates_are_within_error_bounds(spark, folder, exact):
    count_query = "SELECT image_name, count(image_name) FROM pictures GROUP BY 1"
    counts = dict(exact(f"WITH {DECODED_MESSAGES} {count_query}"))
    total = sum(counts.values())
    actual = estimates.frequent_feed_pictures(spark, folder).collect()
    assert {row.image_name for row in actual} >= {
        n for n in counts if counts[n] >= 0.004 * total
    }
    for name, estimate, n_total in actual:
        assert n_total == total
        assert counts[name] >= 0.002 * total >= abs(estimate - counts[name])


def test_finds_frequent_images_in_long_tail_distribution(spark):
    name_expr = "CASE WHEN id % 250 = 0 THEN 'often' WHEN id % 501 = 1 THEN 'seldom' ELSE string(id) END"
    images_df = spark.range(500_000).selectExpr(f"{name_expr} AS image_name")
    actual = collect_sorted(sketches.find_frequent_images(images_df))
    assert actual == [("often", pytest.approx(2000, abs=300), 500_000)]


def test_approx_orphans_never_include_referenced_images(spark, folder, exact):
    orphans = set(exact(LIST_ORPHAN_PICTURES))
    actual = collect_sorted(
        estimates.approx_orphan_screen(spark, folder), "image_name", "n_bytes"
    )
    assert orphans >= set(actual)
    assert 0 <= len(orphans) - len(actual) <= max(2, 0.02 * len(orphans))


def test_approx_orphans_with_filter_at_capacity(spark, many_pictures):
    files_df = spark.range(200_000, 400_000).selectExpr(
        "id", "md5(string(id)) AS image_name"
    )
    orphans_df = sketches.find_approx_orphans(files_df, many_pictures)
    min_id, n_orphans = orphans_df.selectExpr("min(id)", "count(*)").first()
    assert min_id >= 300_000 and n_orphans >= 99_900
