"""Tests for paid fee bounds, checked by brute force over all allocations of a block's gas."""

from __future__ import annotations

import random
from itertools import accumulate, product

from ledgermill.operators.running_totals import with_exclusive_running_total
from ledgermill.reports.fees import paid_fee_bounds
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe, utc_datetime, make_tx, write_ledger


def make_gas_tx(block_hash: str, gas: int | None, price: int | None, **fields) -> dict:
    return make_tx("a", "b", block_hash=block_hash, gas=gas, gas_price=price, **fields)


def make_block(name: str, gas_used: int | None, declared: int | None) -> dict:
    return {
        "block_hash": name,
        "block_number": 1,
        "gas_used": gas_used,
        "declared_txs": declared,
    }


def test_running_totals_span_range_partitions_of_skewed_key(spark, at_any_size):
    sizes = {"hot": 300, "warm": 20, "cold": 2}
    expected = []
    for key, size in sizes.items():
        values = [index * 7 % 11 - 3 for index in range(size)]
        expected += zip(
            [key] * size, range(size), values, accumulate(values, initial=0)
        )
    df = make_dataframe(spark, "key string, place bigint, value bigint", expected[::-1])
    assert_rows_equal(
        with_exclusive_running_total(df, ["key"], "place", "value"), expected
    )


def test_fee_bounds_match_brute_force_min_and_max(spark, tmp_path):
    rng = random.Random(0)
    blocks = []
    txs = []
    expected = []
    for block_hash in map(str, range(200)):
        gas_bids = [
            (rng.randint(1, 7), rng.randint(0, 4)) for _ in range(rng.randint(0, 4))
        ]
        gas_used = rng.randint(len(gas_bids), 4 * len(gas_bids) + 1)
        fees = [
            sum(used * price for used, (_, price) in zip(allocation, gas_bids))
            for allocation in product(*(range(2, gas + 1) for gas, _ in gas_bids))
            if sum(allocation) == gas_used
        ]
        blocks.append(make_block(block_hash, gas_used, len(gas_bids)))
        txs += [make_gas_tx(block_hash, gas, price) for gas, price in gas_bids]
        bounds = (min(fees, default=None), max(fees, default=None))
        expected.append(
            (block_hash, "bounded" if fees else "inconsistent", len(gas_bids), *bounds)
        )
    ledger = write_ledger(tmp_path, ledger_blocks=blocks, ledger_txs=txs)
    assert_rows_equal(paid_fee_bounds(spark, ledger, minimum_gas=2), expected)


def test_fee_bounds_handle_missing_data_duplicates_and_large_prices(spark, tmp_path):
    blocks = [make_block("exact", 30_000, 1)] * 2 + [
        make_block("abandoned", 21_000, 1),
        make_block("idle", 0, 0),
    ]
    blocks += [
        make_block("no use", None, 0),
        make_block("no count", 0, None),
        make_block("too little", 0, 1),
    ]
    blocks += [make_block("no gas", 21_000, 1), make_block("no price", 21_000, 1)]
    txs = [
        make_gas_tx(
            "exact", 50_000, 10**32 + 1, tx_hash="moved", loaded_at=utc_datetime(9)
        )
    ] * 2
    txs += [
        make_gas_tx("abandoned", 21_000, 1, tx_hash="moved"),
        make_gas_tx("too little", 0, 10**37),
    ]
    txs += [
        make_gas_tx("no gas", None, 1),
        make_gas_tx("no price", 21_000, None),
        make_gas_tx("unknown", 21_000, 1),
    ]
    incomplete = {
        "abandoned": 0,
        "no use": 0,
        "no count": 0,
        "no gas": 1,
        "no price": 1,
    }
    expected = [
        ("exact", "bounded", 1, *[30_000 * (10**32 + 1)] * 2),
        ("idle", "bounded", 0, 0, 0),
        ("too little", "inconsistent", 1, None, None),
        *(
            (block_hash, "incomplete", count, None, None)
            for block_hash, count in incomplete.items()
        ),
    ]
    ledger = write_ledger(tmp_path, ledger_blocks=blocks, ledger_txs=txs)
    assert_rows_equal(paid_fee_bounds(spark, ledger), expected)
