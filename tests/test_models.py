"""Evaluate the models on holdout data and on inputs with insufficient training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.models import queries
from starwright.models.effects import SCORE, fit_effects
from starwright.models.forecast import forecast_orders
from starwright.models.recommendations import get_purchases_before, recommend
from starwright.models.segments import segment_customers
from starwright.models.ship_delay import predict_lead_times
from starwright.models.violation_risk import predict_risk
from starwright.sources.history import PREVIOUS_EXTRACT_TIME as CUTOFF
from starwright.sources.history import current_sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    TERRITORIES,
)
from tests.building import (
    make_citations,
    create_df,
    header,
    make_order_line,
    make_proceeding,
    records_to_df,
)
from tests.comparing import collect_sorted, sql_rows

PURCHASES_SQL = """
SELECT DISTINCT customer_id, product_id, order_date < TIMESTAMP '2025-06-01'
FROM order_lines JOIN order_headers USING (order_id)
WHERE quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL"""


def test_effects_are_additive_and_zero_for_unseen_levels(spark):
    train_df = create_df(
        spark,
        "a int, b int, y double",
        (1, 1, 11.0),
        (1, None, 13.0),
        (2, 1, 21.0),
        (2, None, 23.0),
    )
    model = fit_effects(
        train_df, 17, [F.col("a"), F.col("b")], lambda score: F.avg(F.col("y") - score)
    )
    test_df = create_df(spark, "a int, b int", (1, None), (2, 9), (9, 9))
    assert collect_sorted(model.score(test_df), "a", SCORE) == [
        (1, 13.0),
        (2, 22.0),
        (9, 17.0),
    ]


def test_lead_time_model_outperforms_median_baseline(spark, medium_folder):
    predictions_df = queries.ship_delay_model(spark, medium_folder)
    lead_times_sql = (
        "SELECT order_id, ship_date::DATE - order_date::DATE AS days FROM order_headers"
    )
    assert collect_sorted(predictions_df, "order_id", "actual_days") == sql_rows(
        medium_folder, f"{lead_times_sql} WHERE order_date >= '2025-06-01'"
    )
    [(median,)] = sql_rows(
        medium_folder,
        f"SELECT median(days) FROM ({lead_times_sql} WHERE order_date < '2025-06-01' AND ship_date < '2025-06-01')",
    )
    predictions_pdf = predictions_df.toPandas()
    assert np.isfinite(predictions_pdf.predicted_days).all()
    model_mae, baseline_mae = (
        (predictions_pdf.actual_days - prediction).abs().mean()
        for prediction in (predictions_pdf.predicted_days, median)
    )
    assert model_mae <= 0.7 * baseline_mae


def test_lead_time_model_fits_additive_method_and_territory_effects_despite_outliers(
    spark, sources_of
):
    order_date = datetime(2024, 3, 4)
    outliers = [(1, 1, 300), (1, 1, -9)]
    samples = [
        (method_id, territory_id, 3 * method_id + territory_id)
        for method_id in (1, 2)
        for territory_id in (1, 2)
    ] * 30 + outliers
    train_headers = [
        header(
            order_id,
            ship_method_id=method_id,
            territory_id=territory_id,
            order_date=order_date,
            ship_date=order_date + timedelta(days),
        )
        for order_id, (method_id, territory_id, days) in enumerate(samples)
    ]
    test_dates = {"order_date": CUTOFF, "ship_date": None}
    test_headers = [
        header(-1, **test_dates),
        header(-2, ship_method_id=2, territory_id=2, customer_id=None, **test_dates),
    ]
    sources = sources_of(
        order_headers=[*train_headers, *test_headers, header(-3, order_date=None)]
    )
    assert collect_sorted(queries.ship_delay_model(spark, sources.folder)) == [
        (-2, None, 8.0),
        (-1, None, 4.0),
    ]


def test_lead_time_model_has_no_target_leakage(spark, small_folder):
    headers_df = current_sources(spark, small_folder).table(ORDER_HEADERS)
    masked_df = headers_df.withColumn(
        "ship_date", F.when(F.col("order_date") < "2025-06-01", F.col("ship_date"))
    )
    predictions_df, masked_predictions_df = (
        predict_lead_times(df, CUTOFF) for df in (headers_df, masked_df)
    )
    assert collect_sorted(
        predictions_df, "order_id", "predicted_days"
    ) == collect_sorted(masked_predictions_df, "order_id", "predicted_days")


def test_predicts_lead_times_without_training_data(spark):
    headers_df = records_to_df(
        spark, ORDER_HEADERS, {"order_id": 1, "order_date": "2025-07-01"}
    )
    assert collect_sorted(predict_lead_times(headers_df, CUTOFF)) == [(1, None, 0.0)]


def test_risk_model_ranks_cited_inspections_higher(spark, large_folder):
    scores_df = queries.violation_risk_model(spark, large_folder)
    assert collect_sorted(scores_df, "proceeding_id", "cited") == sql_rows(
        large_folder,
        """SELECT proceeding_id, count(violation_id) > 0 FROM proceedings LEFT JOIN proceeding_violations
           USING (proceeding_id) WHERE held_at >= '2025-06-01' GROUP BY proceeding_id""",
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.risk.between(0, 1).all()
    num_positive = scores_pdf.cited.sum()
    num_negative = (~scores_pdf.cited).sum()
    roc_auc = (
        scores_pdf.risk.rank()[scores_pdf.cited].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert roc_auc >= 0.7


def test_unseen_polluter_scores_between_compliant_polluter_and_offender(
    spark, sources_of
):
    train_proceedings = [
        make_proceeding(proceeding_id, polluter_id=1 if proceeding_id < 10 else 2)
        for proceeding_id in range(20)
    ]
    test_proceedings = [
        make_proceeding(100 + polluter_id, polluter_id=polluter_id, held_at=CUTOFF)
        for polluter_id in (1, 2, 3)
    ]
    citations = (
        [
            citation
            for proceeding_id in range(10)
            for citation in make_citations(proceeding_id, 1, 1)
        ]
        + make_citations(15, None)
        + make_citations(102, None)
    )
    sources = sources_of(
        proceedings=[
            *train_proceedings,
            *test_proceedings,
            make_proceeding(99, held_at=None),
        ],
        proceeding_violations=citations,
    )
    offender, compliant, unseen = collect_sorted(
        queries.violation_risk_model(spark, sources.folder)
    )
    assert compliant[:2] == (102, False)
    assert 0 < compliant[2] < unseen[2] < offender[2] < 1


def test_risk_model_has_no_target_leakage(spark, small_folder):
    sources = current_sources(spark, small_folder)
    proceedings_df = sources.table(PROCEEDINGS)
    citations_df = sources.table(PROCEEDING_VIOLATIONS)
    train_citations_df = citations_df.join(
        proceedings_df.where(F.col("held_at") < "2025-06-01"),
        "proceeding_id",
        "left_semi",
    )
    actual_df, expected_df = (
        predict_risk(proceedings_df, df, CUTOFF)
        for df in (citations_df, train_citations_df)
    )
    expected_risks = dict(collect_sorted(expected_df, "proceeding_id", "risk"))
    assert dict(collect_sorted(actual_df, "proceeding_id", "risk")) == pytest.approx(
        expected_risks
    )


def test_forecast_outperforms_yearly_mean_baseline(spark, large_folder):
    forecast_df = queries.order_forecast(spark, large_folder)
    assert collect_sorted(forecast_df.drop("forecast")) == sql_rows(
        large_folder,
        """SELECT territory_id, day, count(*) FILTER (order_date::DATE = day),
                  count(*) FILTER (order_date::DATE BETWEEN DATE '2025-06-01' - 365 AND DATE '2025-05-31') / 365
           FROM (SELECT territory_id, DATE '2025-06-01' + unnest(range(28))::INTEGER AS day
                 FROM territories WHERE extract_no = 2)
           LEFT JOIN order_headers USING (territory_id) GROUP BY territory_id, day""",
    )
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.forecast >= 0).all()
    model_rmse, baseline_rmse = (
        np.sqrt(((forecast_pdf[column] - forecast_pdf.actual_orders) ** 2).mean())
        for column in ("forecast", "baseline")
    )
    assert model_rmse <= 0.75 * baseline_rmse


def test_forecast_learns_weekly_seasonality(spark, sources_of):
    mondays = [datetime(2025, 5, 26) - timedelta(weeks=week) for week in range(70)] * 7
    headers = [
        header(order_id, order_date=day)
        for order_id, day in enumerate([*mondays, None])
    ]
    sources = sources_of(order_headers=headers, territories=[{"territory_id": 1}])
    daily_forecasts = collect_sorted(
        queries.order_forecast(spark, sources.folder), "date_value", "forecast"
    )
    assert len(daily_forecasts) == 28
    assert all(
        forecast == pytest.approx(7 if day.weekday() == 0 else 0, abs=0.1)
        for day, forecast in daily_forecasts
    )


def test_forecast_ignores_holdout_orders(spark, small_folder):
    sources = current_sources(spark, small_folder)
    headers_df = sources.table(ORDER_HEADERS)
    territories_df = sources.table(TERRITORIES)
    train_df = headers_df.where(F.col("order_date") < "2025-06-01")
    actual_df, expected_df = (
        forecast_orders(df, territories_df, CUTOFF.date())
        for df in (headers_df, train_df)
    )
    assert collect_sorted(actual_df.drop("actual_orders")) == collect_sorted(
        expected_df.drop("actual_orders")
    )


def test_forecast_includes_territory_without_history(spark):
    headers_df = records_to_df(
        spark,
        ORDER_HEADERS,
        header(1, order_date="2025-06-02"),
        header(2, order_date=None),
    )
    forecast_df = forecast_orders(
        headers_df, create_df(spark, "territory_id bigint", (1,)), CUTOFF.date(), days=2
    )
    assert collect_sorted(forecast_df) == [
        (1, date(2025, 6, 1), 0, 0.0, 0.0),
        (1, date(2025, 6, 2), 1, 0.0, 0.0),
    ]


def test_segmentation_converges_to_compact_clusters(spark, medium_folder):
    segments_df = queries.customer_segments(spark, medium_folder)
    assert collect_sorted(segments_df.drop("segment")) == sql_rows(
        medium_folder,
        """SELECT customer_id, max(max(order_date::DATE)) OVER () - max(order_date::DATE), count(DISTINCT order_id),
                  sum(line_total)
           FROM order_headers JOIN order_lines USING (order_id)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id""",
    )
    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "num_orders", "spend"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_identical_customers_share_one_segment(spark):
    rfm_schema = (
        "customer_id bigint, recency_days int, num_orders bigint, spend decimal(38,6)"
    )
    segments_df = segment_customers(
        create_df(spark, rfm_schema, (1, 3, 1, "-5"), (2, 3, 1, "0"))
    )
    assert collect_sorted(segments_df, "segment") == [(0,), (0,)]


def test_recommendations_outperform_popularity_baseline(spark, large_folder):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for customer, product, is_train in sql_rows(large_folder, PURCHASES_SQL):
        (train_purchases if is_train else test_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in collect_sorted(
        queries.product_recommendations(spark, large_folder)
    ):
        recommendations[customer][rank] = product
    assert recommendations.keys() == train_purchases.keys()

    hits = baseline_hits = 0
    for customer, products_by_rank in recommendations.items():
        recommended_products = set(products_by_rank.values())
        assert (
            list(products_by_rank) == list(range(1, 11))
            and len(recommended_products) == 10
        )
        assert (
            recommended_products <= buyer_counts.keys()
            and recommended_products.isdisjoint(train_purchases[customer])
        )
        baseline_products = islice(
            (
                product
                for product in best_sellers
                if product not in train_purchases[customer]
            ),
            10,
        )
        hits += not test_purchases[customer].isdisjoint(recommended_products)
        baseline_hits += not test_purchases[customer].isdisjoint(baseline_products)
    assert hits >= 1.2 * baseline_hits


def test_recommends_products_bought_by_similar_customers(spark, sources_of):
    def get_held_out_product(customer: int) -> int:
        return 100 * (customer // 15) + customer % 5

    customers = range(25)
    lines = [
        make_order_line(customer, product)
        for customer in customers
        for product in range(100 * (customer // 15), 100 * (customer // 15) + 5)
        if product != get_held_out_product(customer)
    ]
    excluded_lines = [
        make_order_line(0, get_held_out_product(0), quantity=-1),
        make_order_line(404, 999),
        make_order_line(50, 999),
    ]
    headers = [
        *(header(customer, customer_id=customer) for customer in customers),
        header(50, order_date=CUTOFF),
    ]
    sources = sources_of(order_headers=headers, order_lines=lines * 2 + excluded_lines)
    purchases_df = get_purchases_before(
        sources.table(ORDER_HEADERS), sources.table(ORDER_LINES), CUTOFF
    )
    recommendations = collect_sorted(recommend(purchases_df, count=1, tastes=6))
    assert recommendations == [
        (customer, 1, get_held_out_product(customer)) for customer in customers
    ]


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    full_catalogue_purchases = [(1, product) for product in range(1500)]
    partial_catalogue_purchases = [(2, product) for product in range(1497)]
    purchases_df = create_df(
        spark,
        "customer_id bigint, product_id bigint",
        *full_catalogue_purchases,
        *partial_catalogue_purchases,
        (3, 0),
    )
    recommendations = collect_sorted(
        recommend(purchases_df, tastes=3), "customer_id", "product_id"
    )
    assert Counter(customer for customer, _ in recommendations) == {2: 3, 3: 10}
    assert recommendations[:3] == [(2, 1497), (2, 1498), (2, 1499)]


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.order_forecast,
        queries.product_recommendations,
        queries.ship_delay_model,
        queries.violation_risk_model,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert collect_sorted(query(spark, empty_folder)) == []
