"""Models outperform simple baselines on the holdout period, with no leakage into training."""

import shutil
from collections import Counter, defaultdict
from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hopfare.models import recommendations
from hopfare.models.recommendations import recommend
from hopfare.operators.skew import top_per_key
from hopfare.plans import models
from hopfare.plans.shared_sql import FIRST_DECISIONS, FIRST_REQUESTS, quoted, utc_day
from hopfare.sources.stored import OutputFolder
from tests.support import assert_rows_equal, at, fetch_sql_rows, write_tables


def held_out(table: str, time_column: str) -> str:
    return f"{utc_day(time_column)} > (SELECT max({utc_day(time_column)}) - 14 FROM {table})"


REQUEST_HOLDOUT_FILTER = held_out("order_requests", "received_at")
DECISION_HOLDOUT_FILTER = held_out("order_decisions", "decided_at")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def source(request, data_dir) -> str:
    return str(data_dir / request.param)


def copy_with_replaced_columns(
    source: str, target_dir, table: str, replacement: str
) -> str:
    """Copy the source tables, replacing columns in one of them, and return the new path."""
    shutil.copytree(source, target_dir, ignore=shutil.ignore_patterns(f"{table}.*"))
    target_dir.chmod(0o755)
    source_cte = f"WITH {table} AS (FROM '{source}/{table}.parquet')"
    modified = duckdb.sql(f"{source_cte} SELECT * REPLACE ({replacement}) FROM {table}")
    modified.write_parquet(f"{target_dir}/{table}.parquet")
    return str(target_dir)


def test_approval_model_meets_auc_threshold_and_is_calibrated(spark, source, tmp_path):
    scored = pd.DataFrame(
        models.predict_quote_approval(spark, source, tmp_path).toArrow().to_pydict()
    )
    expected = f"""WITH RECURSIVE {quoted(FIRST_DECISIONS)} SELECT id, state = 'Aprovado'
                   FROM quotes WHERE quote_status = 'ok' AND {DECISION_HOLDOUT_FILTER}"""
    assert_rows_equal(
        list(zip(scored.id, scored.approved)), fetch_sql_rows(source, expected)
    )

    num_approved = scored.approved.sum()
    num_declined = (~scored.approved).sum()
    auc = (
        scored.probability.rank()[scored.approved].mean() - (num_approved + 1) / 2
    ) / num_declined
    assert auc >= 0.67 and scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.approved.mean(), abs=0.05)
    metrics = OutputFolder(spark, tmp_path).read("approval_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)


def test_approval_model_ignores_holdout_labels(spark, sample, tmp_path):
    flipped_labels = f"if({DECISION_HOLDOUT_FILTER} AND state = 'Aprovado', 'Reprovado', state) AS state"
    modified_source = copy_with_replaced_columns(
        sample, tmp_path / "copy", "order_decisions", flipped_labels
    )
    runs = [
        models.predict_quote_approval(spark, folder)
        for folder in (sample, modified_source)
    ]
    expected, actual = (dict(run.select("id", "probability").collect()) for run in runs)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_forecast_beats_store_mean_baseline(spark, source, tmp_path):
    rows = models.forecast_store_demand(spark, source, tmp_path).collect()
    orders = fetch_sql_rows(
        source, f"SELECT id_store, {utc_day('received_at')} FROM {FIRST_REQUESTS}"
    )
    daily_counts = Counter(orders)
    holdout_start = min(row.day for row in rows)
    train_counts = Counter(store for store, day in orders if day < holdout_start)
    train_days = (holdout_start - min(day for _, day in orders)).days
    assert len(rows) == 14 * len(
        fetch_sql_rows(source, "FROM stores")
    ) and holdout_start == date(2024, 4, 15)
    assert all(
        row.actual == daily_counts[row.id_store, row.day] and row.forecast >= 0
        for row in rows
    )

    squared_error = sum((row.actual - row.forecast) ** 2 for row in rows)
    assert squared_error < sum(
        (r.actual - train_counts[r.id_store] / train_days) ** 2 for r in rows
    )
    metrics = OutputFolder(spark, tmp_path).read("forecast_error").first()
    assert metrics.root_mean_squared_error == pytest.approx(
        (squared_error / len(rows)) ** 0.5
    )
    assert metrics.daily_total_error_share <= 0.2


def test_forecast_and_recommendations_ignore_holdout_requests(spark, sample, tmp_path):
    replacements = ", ".join(
        f"if({REQUEST_HOLDOUT_FILTER}, min({column}) OVER (), {column}) AS {column}"
        for column in ("id_store", "id_product")
    )
    modified_source = copy_with_replaced_columns(
        sample, tmp_path / "copy", "order_requests", replacements
    )
    for job in (models.forecast_store_demand, models.recommend_products):
        assert_rows_equal(
            job(spark, modified_source).drop("actual"),
            job(spark, sample).drop("actual"),
        )


def split_requested_products(source: str) -> tuple[dict, dict]:
    """Return each customer's requested products, split into training and holdout periods."""
    splits = defaultdict(set), defaultdict(set)
    query = f"""SELECT {REQUEST_HOLDOUT_FILTER}, id_user, id_product FROM order_requests
                    WHERE id_user IN (SELECT id FROM app_users)
                      AND id_product IN (SELECT id FROM products)"""
    for is_holdout, user, product in fetch_sql_rows(source, query):
        splits[is_holdout][user].add(product)
    return splits


def group_recommendations_by_user(recommendations_df) -> dict[str, list[str]]:
    recs_by_user = defaultdict(list)
    for user, rank, product in sorted(recommendations_df.collect()):
        recs_by_user[user].append(product)
        assert rank == len(recs_by_user[user])
    return recs_by_user


def test_recommendations_beat_popularity_baseline(spark, source, tmp_path):
    recs_by_user = group_recommendations_by_user(
        models.recommend_products(spark, source, tmp_path)
    )
    train, holdout = split_requested_products(source)
    customer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranked_products = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    assert recs_by_user.keys() == train.keys()
    assert all(
        len(set(recs_by_user[user]) - seen) == 10 for user, seen in train.items()
    )

    hits = sum(bool(holdout[user].intersection(recs_by_user[user])) for user in train)
    baseline = {
        user: [p for p in ranked_products if p not in seen][:10]
        for user, seen in train.items()
    }
    assert hits > 1.1 * sum(
        bool(holdout[user].intersection(baseline[user])) for user in train
    )
    assert (
        OutputFolder(spark, tmp_path).read("recommendation_hit_rate").first().hits
        == hits
    )


@pytest.mark.parametrize("rows_per_task", [10_000, 5])
def test_recommends_remaining_unseen_products_from_small_catalog(
    spark, awkward, task_size, rows_per_task
):
    task_size(rows_per_task)
    recs_by_user = group_recommendations_by_user(
        models.recommend_products(spark, awkward)
    )
    catalog = {
        product for (product,) in fetch_sql_rows(awkward, "SELECT id FROM products")
    }
    for user, seen in split_requested_products(awkward)[0].items():
        assert len(recs_by_user[user]) == len(
            set(recs_by_user[user]) & (catalog - seen)
        )
        assert len(recs_by_user[user]) == min(10, len(catalog - seen))


def test_segment_clusters_are_compact_and_converged(spark, source, tmp_path):
    rows = models.segment_customers(spark, source, tmp_path).collect()
    features_sql = f"""WITH RECURSIVE {quoted("order_requests")}
                 SELECT count(*), avg(price), avg(hops) FROM quotes WHERE quote_status = 'ok'
                 GROUP BY id_user ORDER BY id_user"""
    actual = np.array([row[1:] for row in sorted(rows)])
    np.testing.assert_allclose(
        actual[:, :3], np.array(fetch_sql_rows(source, features_sql)), rtol=1e-12
    )

    quotes, price, hops, segment = actual.T
    features = np.column_stack([np.log(quotes), np.log1p(price.clip(0)), hops])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        np.choose(segment.astype(int), distances.T).sum() <= 0.5 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert OutputFolder(spark, tmp_path).read("segment_centres").count() == 5


def test_flags_anomalous_customers(spark, tmp_path):
    """Flag the four synthetic anomalies, but no normal customer, including a high-volume one."""
    normal = {"orders": 10, "answer_every": 1, "quantity": 2, "approvals": 1}
    profiles = {f"ordinary {n}": normal for n in range(150)} | {
        "busy": normal | {"orders": 400},
        "harvester": normal | {"orders": 60, "answer_every": 30},
        "hoarder": normal | {"quantity": 500},
        "raider": normal | {"orders": 1, "quantity": 900},
        "replayer": normal | {"approvals": 4},
    }
    requests, decisions = [], []
    for user, profile in profiles.items():
        for i in range(profile["orders"]):
            order = f"{user}/{i}", at(), user, "shop", "tea", profile["quantity"]
            requests.append((len(requests), *order, at(hours=i)))
            if i % 5 != 1 and i % profile["answer_every"] == 0:
                for _ in range(profile["approvals"]):
                    decisions.append(
                        (len(decisions), *order, "Aprovado", at(20, hours=i))
                    )
    users = [(user, None, None, None, None) for user in [*profiles, "idle"]]
    folder = write_tables(
        tmp_path, app_users=users, order_requests=requests, order_decisions=decisions
    )

    scores = models.flag_unusual_ordering(spark, folder)
    assert scores.where("score >= 0").count() == len(users)
    assert dict(scores.where("flagged").select("id_user", "reason").collect()) == {
        "harvester": "quote_harvesting",
        "hoarder": "bulk_approvals",
        "raider": "bulk_approvals",
        "replayer": "repeated_approvals",
    }


@pytest.mark.parametrize(
    "job, sound",
    [
        (models.predict_quote_approval, "probability BETWEEN 0 AND 1"),
        (models.forecast_store_demand, "forecast BETWEEN 0 AND 1e6"),
        (models.segment_customers, "segment BETWEEN 0 AND 4"),
        (models.flag_unusual_ordering, "score BETWEEN 0 AND 1e6"),
    ],
)
def test_model_outputs_stay_in_range_on_edge_case_data(spark, awkward, job, sound):
    assert job(spark, awkward).selectExpr(sound).distinct().collect() == [(True,)]


def test_recommends_from_store_with_many_equally_popular_products(spark):
    long_tail_orders = [(f"buyer {n}", "wide", f"w{n:03d}") for n in range(150)]
    popular_orders = [(f"fan {n}", "other", "hit") for n in range(20)]
    user_orders = [("ana", "wide", f"w{n:03d}") for n in range(20)]
    history = spark.createDataFrame(
        long_tail_orders + popular_orders + user_orders,
        ["id_user", "id_store", "id_product"],
    )
    recs_by_user = group_recommendations_by_user(
        recommend(history, history.selectExpr("id_product AS id").distinct(), 1)
    )
    assert recs_by_user["ana"] == ["w020"]


@pytest.mark.parametrize(
    "module, job",
    [
        ("segments", models.segment_customers),
        ("approval", models.predict_quote_approval),
    ],
)
def test_raises_when_model_does_not_converge(spark, sample, monkeypatch, module, job):
    monkeypatch.setattr(f"hopfare.models.{module}.MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        job(spark, sample)


def test_ranking_partition_size_is_bounded_for_hot_store(spark, monkeypatch, task_size):
    orders = {(f"u{n}", "busy", f"p{n * k % 60}") for n in range(400) for k in (1, 2)}
    orders |= {
        (f"u{n}", f"s{n % 7}" if n % 5 else None, f"p{50 + n % 23}")
        for n in range(0, 450, 2)
    }
    history = spark.createDataFrame(
        sorted(orders, key=repr), ["id_user", "id_store", "id_product"]
    )
    products = spark.range(80).selectExpr("concat('p', id) AS id")
    expected = recommend(history, products, 3).collect()
    max_partition_sizes = []

    def record_max_partition_size(scores, *args):
        max_partition_sizes.extend(
            scores.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
        )
        return top_per_key(scores, *args)

    task_size(1_000)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_SHELF", 16, raising=False)
    monkeypatch.setattr(recommendations, "top_per_key", record_max_partition_size)
    assert_rows_equal(recommend(history, products, 3), expected)
    assert max(max_partition_sizes) <= 2_000
