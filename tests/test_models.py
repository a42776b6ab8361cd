"""Tests that evaluate the models on holdout data and synthetic data with known patterns."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavelworks.plans.models.arbitration_risk import (
    TRAIN_BEFORE,
    arbitration_risk_model,
    score_sales,
)
from gavelworks.plans.models.sales_forecast import daily_sales_forecast, forecast_month
from gavelworks.plans.models.segments import segment_sellers, seller_segments
from gavelworks.plans.models.trade_rank import dealer_trade_rank
from gavelworks.plans.models.unwind_topics import (
    NO_REASON,
    assign_topics,
    unwind_reason_topics,
)
from gavelworks.sources.tables import read_tables
from tests.support import read_input_records, rows, sample_dir, table, utc


@pytest.fixture(scope="module")
def large():
    return sample_dir("sf0.1")


@pytest.fixture(params=["awkward", "empty"])
def poor_data(request):
    return request.getfixturevalue(request.param)


class TestArbitrationRisk:
    def test_holdout_scores_meet_auc_and_log_loss_targets_without_leakage(
        self, spark, large
    ):
        auctions_df, answers_df = read_tables(
            spark, large, "auctions", "condition_answers"
        )
        _, labels, risk = map(
            np.array, zip(*rows(score_sales(auctions_df, answers_df)))
        )
        train_df = auctions_df.filter(
            F.col("sold") & (F.col("end_time") < TRAIN_BEFORE)
        )
        base_rate = train_df.agg(F.count("arbitration_id") / F.count("*")).first()[0]

        def log_loss(probability):
            return -np.log(np.where(labels, probability, 1 - probability)).mean()

        assert len(risk) >= 2000
        assert (risk[labels][:, None] > risk[~labels]).mean() >= 0.66
        assert log_loss(risk) < log_loss(base_rate)

        masked_label = F.when(F.col("end_time") < TRAIN_BEFORE, F.col("arbitration_id"))
        masked_scores_df = score_sales(
            auctions_df.withColumn("arbitration_id", masked_label), answers_df
        )
        assert [row[-1] for row in rows(masked_scores_df)] == pytest.approx(
            risk, abs=1e-9
        )

    def test_least_frequent_question_affects_risk(self, spark):
        def make_sale(auction_id):
            end_time = TRAIN_BEFORE - timedelta(1 if auction_id < 200 else -1)
            arbitration_id = auction_id if auction_id < 30 else None
            return {
                "id": auction_id,
                "sold": True,
                "end_time": end_time,
                "arbitration_id": arbitration_id,
            }

        answer_keys = [
            (auction_id, question_id)
            for auction_id in range(202)
            for question_id in range(60)
        ]
        answer_keys += [(auction_id, 60) for auction_id in (*range(30), 200)]
        answers = (
            {"auction_id": auction_id, "question_id": q, "yes_no": True}
            for auction_id, q in answer_keys
        )
        auctions_df = table(spark, "auctions", *map(make_sale, range(202)))
        actual = rows(
            score_sales(auctions_df, table(spark, "condition_answers", *answers))
        )
        (*_, risk_with_answer), (*_, risk_without_answer) = actual
        assert risk_with_answer > 4 * risk_without_answer

    def test_every_holdout_sale_has_a_probability(self, spark, poor_data):
        holdout_sales = [
            (sale["id"], sale["arbitration_id"] is not None)
            for sale in read_input_records(poor_data, "auctions")
            if sale["sold"] and sale["end_time"] and sale["end_time"] >= TRAIN_BEFORE
        ]
        scored = rows(arbitration_risk_model(spark, poor_data))
        assert [row[:2] for row in scored] == sorted(holdout_sales)
        assert all(0 < risk < 1 for *_, risk in scored)


class TestSalesForecast:
    def test_beats_baseline_without_leakage(self, spark, large):
        auctions_df, calendar_df = read_tables(
            spark, large, "auctions", "finance_calendar"
        )
        december_rows = rows(forecast_month(auctions_df, calendar_df))
        _, actual, forecast, baseline = map(np.array, zip(*december_rows))
        assert baseline[0] >= 20
        assert abs(forecast - actual).mean() <= 0.6 * abs(baseline - actual).mean()

        train_df = auctions_df.filter(F.col("end_time") < utc("2018-12-01 05:00"))
        train_only_forecast_df = forecast_month(train_df, calendar_df)
        assert [row[2] for row in rows(train_only_forecast_df)] == pytest.approx(
            forecast
        )

    def test_learns_weekday_and_holiday_effects_despite_outlier(self, spark):
        days = [utc("2018-09-08 17:00") + timedelta(offset) for offset in range(115)]
        holidays = {days[9], days[31], days[53], days[108]}
        work_day_values = {
            day: float(day.weekday() < 5 and day not in holidays) for day in days
        }
        end_times = [
            day for day in days for _ in range(10 * int(work_day_values[day]))
        ] + [days[80]] * 500
        sales = (
            {"id": i, "sold": True, "end_time": end} for i, end in enumerate(end_times)
        )
        calendar_rows = (
            {
                "sheet": "days",
                "cal_date": day.date(),
                "work_day_value": work_day_values[day],
            }
            for day in days
        )
        calendar_df = table(spark, "finance_calendar", *calendar_rows)
        actual = rows(forecast_month(table(spark, "auctions", *sales), calendar_df))
        assert {baseline for *_, baseline in actual} == {(20 * 10 + 500) / 28}
        assert [row[2] for row in actual] == pytest.approx(
            [row[1] for row in actual], abs=2.6
        )

    def test_learns_from_previous_year_holidays(self, spark):
        days = [utc("2017-12-02 17:00") + timedelta(offset) for offset in range(395)]
        holidays = {day for day in days if day.month == 12 and day.day in (24, 25, 31)}
        end_times = [day for day in days if day not in holidays for _ in range(4)]
        sales = (
            {"id": i, "sold": True, "end_time": end} for i, end in enumerate(end_times)
        )
        calendar_rows = (
            {
                "sheet": "days",
                "cal_date": day.date(),
                "work_day_value": float(day not in holidays),
            }
            for day in days
        )
        calendar_df = table(spark, "finance_calendar", *calendar_rows)
        actual = rows(forecast_month(table(spark, "auctions", *sales), calendar_df))
        assert [row[2] for row in actual[22:26]] == pytest.approx([4, 1, 1, 4])

    def test_forecast_is_finite_with_sparse_or_empty_history(self, spark, poor_data):
        actual = rows(daily_sales_forecast(spark, poor_data))
        assert [row[0].day for row in actual] == list(range(1, 32))
        assert all(0 <= forecast < 100 for _, _, forecast, _ in actual)


class TestSellerSegments:
    def test_four_segments_explain_feature_variance(self, spark, large):
        sellers = np.array(rows(seller_segments(spark, large)))
        listing_counts = Counter(
            row["dealer_id"] for row in read_input_records(large, "auctions")
        )
        assert dict(sellers[:, :2]) == {
            dealer: count
            for dealer, count in listing_counts.items()
            if dealer is not None and count >= 5
        }
        features = np.column_stack([np.log(sellers[:, 1]), sellers[:, 2:5]])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        clusters = [features[sellers[:, 5] == segment] for segment in range(4)]
        assert all(map(len, clusters))
        inertia = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        assert inertia <= 0.7 * features.size

    @pytest.mark.parametrize("kinds", [0, 1, 2])
    def test_identical_sellers_share_a_segment_with_few_distinct_profiles(
        self, spark, kinds
    ):
        listings = (
            {"id": n, "dealer_id": n // 5, "sold": n >= 15} for n in range(15 * kinds)
        )
        sellers_df = segment_sellers(table(spark, "auctions", *listings))
        actual = set(rows(sellers_df, "sold_share", "segment"))
        assert len(actual) == len({segment for _, segment in actual}) == kinds


def test_trade_rank_scores_satisfy_pagerank_equation(spark, poor_data):
    seller_by_auction = {
        sale["id"]: sale["dealer_id"]
        for sale in read_input_records(poor_data, "auctions")
        if sale["sold"] and not sale["unwound"]
    }
    payments = read_input_records(poor_data, "auction_payments")
    purchases = {
        (payment["auction_id"], payment["b_dealer_id"]) for payment in payments
    }
    pairs = [(buyer, seller_by_auction.get(auction)) for auction, buyer in purchases]
    trades = [pair for pair in pairs if None not in pair and pair[0] != pair[1]]
    purchase_counts, sale_counts = (
        Counter(trade[side] for trade in trades) for side in (0, 1)
    )

    actual = rows(dealer_trade_rank(spark, poor_data))
    dealers = sorted(purchase_counts | sale_counts)
    assert [row[:3] for row in actual] == [
        (d, purchase_counts[d], sale_counts[d]) for d in dealers
    ]
    scores = {dealer: value for dealer, *_, value in actual}
    dangling_mass = sum(
        value for dealer, value in scores.items() if not purchase_counts[dealer]
    )
    for dealer, value in scores.items():
        inflow = sum(
            scores[buyer] / purchase_counts[buyer]
            for buyer, seller in trades
            if seller == dealer
        )
        assert value == pytest.approx(
            (0.15 + 0.85 * dangling_mass) / len(scores) + 0.85 * inflow, abs=1e-9
        )


class TestUnwindTopics:
    # Synthetic notes are sampled from one reason's vocabulary plus a few common words.
    REASONS = [
        "frame rust welded bent rail structural".split(),
        "odometer mileage rollback cluster reading swapped".split(),
        "payment funds lender bounced declined unpaid".split(),
    ]
    COMMON = ["called", "the", "buyer"]

    def test_recovers_topics_from_synthetic_notes(self, spark):
        rng = Random(5)
        true_reasons = [0] * 150 + [1] * 90 + [2] * 40
        notes = [
            ", ".join(
                [*rng.choices(self.REASONS[reason], k=8), rng.choice(self.COMMON)]
            )
            for reason in true_reasons
        ]
        unwinds = (
            {"id": i, "auction_id": i, "status_name": "unwound", "notes": note}
            for i, note in enumerate([*notes, None, "", "🚗 unheard"])
        )
        actual = rows(assign_topics(table(spark, "auction_status", *unwinds)))

        assert [topic for _, _, topic, _ in actual] == [
            reason + 1 for reason in true_reasons
        ] + [0, 0, 0]
        labels = {topic: words for _, _, topic, words in actual}
        assert labels.pop(0) == NO_REASON
        for topic, words in labels.items():
            assert set(words.split(", ")) <= set(self.REASONS[topic - 1])

    def test_handles_non_latin_scripts_and_large_vocabulary(self, spark):
        words = ["".join(letters) for letters in product("bcdfghjklmnpq", repeat=4)]
        notes = [" ".join(words)] * 30 + ["Ржавая рама"] * 20 + ["里程表造假"] * 10
        unwinds = (
            {"id": i, "auction_id": i, "status_name": "unwound", "notes": note}
            for i, note in enumerate(notes)
        )
        actual = rows(
            assign_topics(table(spark, "auction_status", *unwinds), max_topics=4)
        )
        assert len(words) > 20_000
        assert [topic for _, _, topic, _ in actual] == [1] * 30 + [2] * 20 + [3] * 10
        assert actual[30][3] == "рама, ржавая"

    def test_every_unwound_auction_has_one_topic(self, spark, data_dir):
        unwound_ids = {
            entry["auction_id"]
            for entry in read_input_records(data_dir, "auction_status")
            if (entry["status_name"] or "").endswith("unwound")
        }
        actual = rows(unwind_reason_topics(spark, data_dir))
        assert [row[0] for row in actual] == sorted(unwound_ids - {None})
        assert all(None not in row for row in actual)
