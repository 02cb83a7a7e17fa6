"""Tests for token transfer decoding and large-integer arithmetic. All calldata is synthetic."""

from __future__ import annotations

import random

from ledgermill.functions.wide_numbers import hex_to_decimal, wide_sum
from ledgermill.plans.tokens import TRANSFER_SELECTOR, token_balances_job
from ledgermill.storage.versions import open_output
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe, utc_datetime, make_tx, write_ledger

MAX_UINT256 = 2**256 - 1
ANN, BOB = "0x" + "a" * 40, "0x" + "0" * 39 + "b"


def encode_transfer_calldata(recipient: str, amount: int) -> str:
    return f"{TRANSFER_SELECTOR}{recipient[2:]:0>64}{amount:064x}"


def test_hex_to_decimal_is_exact(spark):
    rng = random.Random(0)
    numbers = [MAX_UINT256, *map(rng.getrandbits, range(257))]
    numbers += [10**power - offset for power in range(78) for offset in (0, 1)]
    expected = [(None, None), *((f"{number:x}", str(number)) for number in numbers)]
    hex_df = make_dataframe(spark, "digits string", expected)
    assert_rows_equal(hex_df.select("digits", hex_to_decimal("digits")), expected)


def test_wide_sum_handles_carry_and_borrow(spark):
    rng = random.Random(1)
    groups = [
        [0],
        [MAX_UINT256, -MAX_UINT256],
        [10**72, -1],
        [1, -(10**72)],
        [-MAX_UINT256] * 2000,
        [-1],
    ]
    groups += [
        [rng.randint(-(2**bits), 2**bits) for _ in range(9)] for bits in range(255)
    ]
    rows = [
        (key, str(abs(n)), 1 if n > 0 else -1)
        for key, terms in enumerate(groups)
        for n in terms
    ]
    terms_df = make_dataframe(spark, "key bigint, digits string, sign bigint", rows)
    expected = [(key, str(sum(terms))) for key, terms in enumerate(groups)]
    assert_rows_equal(terms_df.groupBy("key").agg(wide_sum("digits", "sign")), expected)


def test_token_balances_job_decodes_transfers_and_is_idempotent(spark, tmp_path):
    def make_call_tx(
        tx_hash: str,
        sender: str | None,
        calldata: str | None,
        token: str = "t",
        **fields,
    ) -> dict:
        return make_tx(sender, token, tx_hash=tx_hash, input_data=calldata, **fields)

    txs = [
        *[
            make_call_tx(
                "twice", ANN, encode_transfer_calldata(BOB, MAX_UINT256), time=5
            )
        ]
        * 2,
        make_call_tx(
            "again", ANN, encode_transfer_calldata(BOB, MAX_UINT256), time=None
        ),
        make_call_tx("own", BOB, encode_transfer_calldata(BOB, 7)),
        make_call_tx("zero", ANN, encode_transfer_calldata(BOB, 0), "u"),
        make_call_tx("replaced", ANN, encode_transfer_calldata(BOB, 1)),
        make_call_tx("replaced", ANN, None, loaded_at=utc_datetime(9)),
        make_call_tx("no token", ANN, encode_transfer_calldata(BOB, 1), "plain"),
        make_call_tx(
            "other method", ANN, "0x00000000" + encode_transfer_calldata(BOB, 1)[10:]
        ),
        make_call_tx("nobody", None, encode_transfer_calldata(BOB, 1)),
        make_call_tx("short", ANN, TRANSFER_SELECTOR),
        make_call_tx("long", ANN, encode_transfer_calldata(BOB, 1) + "\n"),
        make_call_tx("capital", ANN, encode_transfer_calldata("0x" + "A" * 40, 1)),
        make_call_tx("dirty", ANN, encode_transfer_calldata("0x" + "1" * 41, 1)),
    ]
    token_flags = [("t", True), ("t", True), ("t", None), ("u", True), ("plain", False)]
    contracts = [
        {"address": address, "is_token": is_token} for address, is_token in token_flags
    ]
    input_dir = write_ledger(
        tmp_path / "in", ledger_txs=txs, ledger_contracts=contracts
    )
    for _ in range(2):
        balances_df = token_balances_job(spark, input_dir, str(tmp_path))

    nonzero_balances = [
        ("t", ANN, 2, 0, str(-2 * MAX_UINT256)),
        ("t", BOB, 1, 3, str(2 * MAX_UINT256)),
    ]
    assert_rows_equal(
        balances_df, [*nonzero_balances, ("u", ANN, 1, 0, "0"), ("u", BOB, 0, 1, "0")]
    )
    output = open_output(spark, str(tmp_path), "tokens")
    expected_transfers = [
        ("twice", "t", ANN, BOB, str(MAX_UINT256), 5),
        ("again", "t", ANN, BOB, str(MAX_UINT256), None),
        ("own", "t", BOB, BOB, "7", 0),
        ("zero", "u", ANN, BOB, "0", 0),
    ]
    assert_rows_equal(output.read("transfers"), expected_transfers)
    expected_reasons = {"nobody": "no_sender", "capital": "not_hex", "dirty": "padding"}
    expected_reasons |= {"short": "length", "long": "length"}
    assert_rows_equal(
        output.read("rejected").select("tx_hash", "reason"), expected_reasons.items()
    )
