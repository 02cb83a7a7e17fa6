"""Test model quality on held-out data, absence of label leakage and handling of tiny inputs."""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermill.models import (
    anomalies,
    block_size,
    gas_forecast,
    scam_addresses,
    scam_categories,
    sender_segments,
)
from ledgermill.sources.tables import CONTRACTS, LISTINGS, TXS
from ledgermill.statements import load_statement
from tests.comparing import assert_rows_equal, fetch_sql_rows, collect_rows
from tests.ledgers import make_tx, write_ledger

MODELS = (
    scam_addresses.scam_address_classifier,
    scam_categories.scam_category_classifier,
    gas_forecast.gas_price_forecast,
    sender_segments.sender_segments,
    block_size.block_size_model,
    anomalies.tx_anomaly_scores,
)


def read_report(output_dir: Path) -> dict:
    (line,) = [
        line
        for path in output_dir.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    return json.loads(line)


@pytest.mark.parametrize("model", MODELS)
def test_empty_ledger_returns_no_rows(spark, empty_ledger, model):
    assert collect_rows(model(spark, empty_ledger)) == []


@pytest.mark.parametrize(
    ("model", "column", "highest", "keys"),
    [
        (
            scam_addresses.scam_address_classifier,
            "score",
            1,
            "SELECT to_address FROM ledger_txs"
            " WHERE to_address NOT IN (SELECT address FROM ledger_contracts)"
            " GROUP BY 1 HAVING count(DISTINCT from_address) >= 3",
        ),
        (
            sender_segments.sender_segments,
            "segment",
            5,
            "SELECT DISTINCT from_address FROM ledger_txs"
            " WHERE from_address IS NOT NULL AND gas IS NOT NULL",
        ),
        (
            anomalies.tx_anomaly_scores,
            "anomaly_score",
            1_000,
            "SELECT DISTINCT tx_hash FROM ledger_txs",
        ),
    ],
    ids=["addresses", "senders", "transactions"],
)
def test_edge_case_rows_get_valid_predictions(
    spark, awkward_ledger, model, column, highest, keys
):
    rows = model(spark, awkward_ledger).collect()
    assert_rows_equal([row[:1] for row in rows], fetch_sql_rows(awkward_ledger, keys))
    assert all(0 <= row[column] <= highest for row in rows)


def test_address_classifier_meets_held_out_auc_threshold(
    spark, big_sample_ledger, tmp_path
):
    rows = scam_addresses.scam_address_classifier(
        spark, big_sample_ledger, str(tmp_path)
    ).collect()
    eligible_sql = """
        SELECT to_address,
            coalesce(to_address IN (SELECT lower(trim(address)) FROM scam_listings), false),
            to_address[-1] IN ('0', '1', '2', '3')
        FROM ledger_txs WHERE to_address NOT IN (SELECT address FROM ledger_contracts)
        GROUP BY 1 HAVING count(DISTINCT from_address) >= 3
    """
    assert_rows_equal(
        [row[:3] for row in rows], fetch_sql_rows(big_sample_ledger, eligible_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    listed_scores, unlisted_scores = (
        np.array([row.score for row in rows if row.held_out and row.is_listed == label])
        for label in (True, False)
    )
    auc = (listed_scores[:, None] > unlisted_scores).mean()
    assert auc >= 0.85
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_held_out_listings_do_not_leak_into_scores(spark, sample_ledger):
    txs, listings, contracts = (
        table.read(spark, sample_ledger) for table in (TXS, LISTINGS, CONTRACTS)
    )
    scores, scores_without_held_out = (
        dict(
            scam_addresses.score_recipients(txs, input_listings, contracts)
            .select("address", "score")
            .collect()
        )
        for input_listings in (
            listings,
            listings.where(~F.trim("address").rlike("[0-3]$")),
        )
    )
    assert scores_without_held_out == pytest.approx(scores, abs=1e-9)


@pytest.mark.parametrize("listed", [[], ["x7"]])
def test_addresses_are_scored_with_minimal_training_data(spark, tmp_path, listed):
    txs = [
        make_tx(sender, addr, None, None)
        for sender in "abc"
        for addr in ("x1", "x7", "x8", "")
    ]
    listings = [{"scam_id": "1", "address": f" {addr.upper()}"} for addr in listed]
    ledger = write_ledger(tmp_path, ledger_txs=txs, scam_listings=listings)
    rows = scam_addresses.scam_address_classifier(spark, ledger).collect()
    assert [row.address for row in rows if row.is_listed] == listed
    assert len(rows) == 4 and all(0 <= row.score <= 1 for row in rows)


def test_category_classifier_meets_held_out_accuracy_threshold(
    spark, big_sample_ledger, tmp_path
):
    rows = scam_categories.scam_category_classifier(
        spark, big_sample_ledger, str(tmp_path)
    ).collect()
    eval_rows = [row for row in rows if row.held_out and row.known_category]
    accuracy = np.mean(
        [row.predicted_category == row.known_category for row in eval_rows]
    )
    assert accuracy >= 0.7
    assert read_report(tmp_path) == {
        "scams": len(eval_rows),
        "accuracy": pytest.approx(accuracy),
    }


def test_held_out_categories_do_not_leak_into_predictions(spark, awkward_ledger):
    listings = LISTINGS.read(spark, awkward_ledger)
    labels_sql = """
        SELECT scam_id,
            CASE WHEN count(DISTINCT category) = 1
                AND min(category) IN ('Phishing', 'Scamming', 'Fake ICO') THEN min(category) END,
            scam_id[-1] IN ('0', '5')
        FROM scam_listings GROUP BY 1
    """
    rows = collect_rows(scam_categories.predict_categories(listings))
    assert_rows_equal(
        [row[:3] for row in rows], fetch_sql_rows(awkward_ledger, labels_sql)
    )
    assert {row[3] for row in rows} <= set(scam_categories.CATEGORIES)

    relabeled = F.when(F.col("scam_id").rlike("[05]$"), "Fake ICO").otherwise(
        F.col("category")
    )
    rerun_df = scam_categories.predict_categories(
        listings.withColumn("category", relabeled)
    )
    assert_rows_equal(
        rerun_df.select("scam_id", "predicted_category"),
        [(row[0], row[3]) for row in rows],
    )


def test_forecast_outperforms_previous_day_baseline(spark, big_sample_ledger):
    rows = gas_forecast.gas_price_forecast(spark, big_sample_ledger).collect()

    def log_error(price_col: str) -> float:
        return sum(
            abs(math.log(float(row[price_col]) / float(row.actual_price)))
            for row in rows
        )

    assert len(rows) == 90 and log_error("forecast_price") <= 0.9 * log_error(
        "previous_price"
    )


def test_forecast_covers_last_90_days(spark, awkward_ledger):
    medians_sql = f"""
        SELECT day, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS price
        FROM ({load_statement("dated_txs")}) WHERE day IS NOT NULL AND gas_price > 0 GROUP BY day
    """
    recent_days_sql = f"""
        SELECT day, price, lag(price) OVER (ORDER BY day) AS previous FROM ({medians_sql})
        QUALIFY previous IS NOT NULL AND day > max(day) OVER () - 90
    """
    rows = collect_rows(gas_forecast.gas_price_forecast(spark, awkward_ledger))
    assert_rows_equal(
        [row[:3] for row in rows], fetch_sql_rows(awkward_ledger, recent_days_sql)
    )
    assert all(0 < row[3] < math.inf for row in rows)


def test_forecast_does_not_use_same_day_or_future_prices(spark, sample_ledger):
    daily_df = gas_forecast.median_daily_prices(TXS.read(spark, sample_ledger))
    baseline = sorted(
        collect_rows(
            gas_forecast.forecast_prices(daily_df).select("day", "forecast_price")
        )
    )
    cutoff_day = baseline[10][0]
    multiplier = F.when(F.col("day") >= cutoff_day, 100).otherwise(1)
    perturbed_df = gas_forecast.forecast_prices(
        daily_df.withColumn("actual_price", daily_df.actual_price * multiplier)
    )
    assert_rows_equal(
        perturbed_df.where(F.col("day") <= cutoff_day).select("day", "forecast_price"),
        baseline[:11],
    )


@pytest.mark.parametrize("ledger", ["sample_ledger", "big_sample_ledger"])
def test_segments_have_low_within_cluster_variance(spark, request, ledger):
    ledger = request.getfixturevalue(ledger)
    rows = collect_rows(sender_segments.sender_segments(spark, ledger))
    features_sql = """
        SELECT from_address, count(*), count(DISTINCT to_address), coalesce(sum(value), 0), avg(gas)
        FROM ledger_txs WHERE from_address IS NOT NULL AND gas IS NOT NULL GROUP BY 1
    """
    assert_rows_equal([row[:5] for row in rows], fetch_sql_rows(ledger, features_sql))

    features = np.log1p(
        np.array([row[1:5] for row in rows], dtype=float) / [1, 1, 1e18, 1]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_senders_share_a_segment(spark, tmp_path, kinds):
    txs = [
        make_tx(f"{name}{gas}", None, None, gas=gas)
        for name in "abc"
        for gas in range(kinds)
    ]
    rows = sender_segments.sender_segments(
        spark, write_ledger(tmp_path, ledger_txs=txs)
    ).collect()
    assert len({row.segment for row in rows}) == len({row[4:] for row in rows}) == kinds


@pytest.mark.parametrize(
    "predictors",
    [
        pytest.param(lambda n: (n % 7, n * n * 1_000), id="independent"),
        pytest.param(lambda n: (n, 21_000 * n + 5), id="collinear"),
        pytest.param(lambda n: (3, n), id="constant count"),
        pytest.param(lambda n: (0, 0), id="both constant"),
    ],
)
def test_block_size_model_matches_least_squares_fit(spark, tmp_path, predictors):
    sizes = [500 + 90 * n + 13 * (n % 5) for n in range(30)]
    design_matrix = np.array([(1, *predictors(n)) for n in range(30)])
    blocks = [
        {"block_hash": f"{n:02}", "size": size, "declared_txs": count, "gas_used": gas}
        for n, (size, (_, count, gas)) in enumerate(zip(sizes, design_matrix))
    ]
    incomplete_block = {"block_hash": "no gas", "size": 10**6, "declared_txs": 1}
    ledger = write_ledger(
        tmp_path / "in", ledger_blocks=[*blocks, *blocks[:5], incomplete_block]
    )

    rows = sorted(
        block_size.block_size_model(spark, ledger, str(tmp_path / "out")).collect()
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, sizes, rcond=None)[0]
    assert [row.fitted_size for row in rows] == pytest.approx(fitted)
    assert design_matrix @ list(
        read_report(tmp_path / "out").values()
    ) == pytest.approx(fitted)


def test_anomalies_are_scored_against_their_peer_group(spark, tmp_path, at_any_size):
    rng = Random(0)

    def make_payment(sender, value, day=0, gas=21_000, price=None, **fields):
        jitter = rng.uniform(0.8, 1.2)
        price = price or (10**9 if day == 0 else 5 * 10**9)
        fields |= {"gas": gas, "gas_price": int(price * jitter)}
        return make_tx(
            sender, f"{sender}'s shop", int(value * jitter), day * 86_400, **fields
        )

    normal_txs = [make_payment("whale", 10**21, n % 2) for n in range(100)]
    normal_txs += [make_payment("saver", 10**16, n % 2) for n in range(100)]
    unusual_txs = [
        make_payment("saver", 10**21, tx_hash="splurge"),
        make_payment("whale", 10**21, price=10**12, tx_hash="slip"),
        make_payment("whale", 10**21, gas=8_000_000, tx_hash="glutton"),
        make_tx(None, None, 0, None, tx_hash="blank"),
    ]
    ledger = write_ledger(tmp_path, ledger_txs=normal_txs + unusual_txs + unusual_txs)
    rows = sorted(
        anomalies.tx_anomaly_scores(spark, ledger).collect(),
        key=lambda row: -row.anomaly_score,
    )
    assert len(rows) == len(normal_txs + unusual_txs)
    flagged_features = {row.tx_hash: row.reason.split()[0] for row in rows[:3]}
    assert flagged_features == {
        "splurge": "value",
        "slip": "gas_price",
        "glutton": "gas",
    }
    assert rows[2].anomaly_score > 3 * rows[3].anomaly_score
    assert (rows[-1].tx_hash, rows[-1].anomaly_score, rows[-1].reason) == (
        "blank",
        0,
        None,
    )
