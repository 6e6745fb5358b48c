"""Warehouse tables and extracts on hand-worked rows; addresses, hashes and amounts are made up for the test."""

import glob
from decimal import Decimal

import pytest

from blockframe import schemas
from blockframe.operators import chain
from blockframe.sources import storage

ZERO = "0x" + "0" * 64
CREATED, POOL = "0x" + "Cc" * 20, "0x" + "Aa" * 20
SENDER, RECEIVER = "11" * 20, "22" * 20
RECEIPTS = ("block_number long, transaction_index long, gas_used long, effective_gas_price decimal(38,0), status long, "
            "contract_address string, logs array<struct<address:string,topics:array<string>,data:string,transaction_hash:string>>")


def words(*numbers):
    return "".join(format(n, "064x") for n in numbers)


def topic(address):
    return "0x" + "0" * 24 + address


@pytest.fixture(scope="module")
def receipts(spark):
    swap = (POOL, ["0x" + chain.SWAP_HEX.upper(), topic(SENDER), topic(RECEIVER)], "0x" + words(2**200 + 1, 0, 3, 4), "0xT1")
    mint = (POOL, ["0x" + chain.MINT_HEX, topic(SENDER)], "0x" + words(5, 2**256 - 1), "0xT1")
    short_swap = (POOL, ["0x" + chain.SWAP_HEX, topic(SENDER), topic(RECEIVER)], "0x" + words(1), "0xT1")
    bare = (POOL, [], "0x", "0xT0")
    return spark.createDataFrame([
        (7, 1, 50, Decimal(9), 1, None, [swap, mint, short_swap]),
        (7, 1, 40, Decimal(9), 1, None, [bare]),  # a repeat that used less gas
        (7, 0, 21000, Decimal(8), 0, CREATED, [bare]),
    ], RECEIPTS)


def test_events_are_numbered_across_a_block(receipts):
    rows = sorted(chain.flatten_events(receipts).collect(), key=lambda r: r["idx_in_block"])
    assert [(r["idx_in_block"], r["transaction"], r["data_len"], r["data_prefix_u256"], r["topic_num"]) for r in rows] == [
        (0, "0xT0", 0, "0", 0), (1, "0xT1", 128, str(2**200 + 1), 3), (2, "0xT1", 64, "5", 2), (3, "0xT1", 32, "1", 3)]
    assert rows[0]["topic0"] == ZERO and rows[0]["data_prefix_128bytes"] == "0x" and rows[0]["account"] == POOL.lower()
    assert rows[1]["topic2"] == topic(RECEIVER) and rows[1]["topic3"] == ZERO


def test_extracts(spark, receipts, tmp_path):
    view = chain.event_hex_view(chain.flatten_events(receipts))
    first = 7 << 32
    assert sorted((r["id"], r["tx_idx"], r["tx_message_hash"]) for r in view.collect()) == [
        (first, first, "t0"), (first + 1, first + 1, "t1"), (first + 2, first + 1, "t1"), (first + 3, first + 1, "t1")]
    head = ("t1", POOL[2:].lower(), SENDER)
    swaps = chain.extract_swaps(view)
    assert [tuple(r) for r in swaps.collect()] == [(first + 1, first + 1, *head, str(2**200 + 1), "0", "3", "4", RECEIVER)]
    assert [tuple(r) for r in chain.extract_mints(view).collect()] == [(first + 2, first + 1, *head, "5", str(2**256 - 1))]
    assert chain.extract_burns(view).count() == chain.extract_pair_created(view).count() == 0

    path = str(tmp_path / "events")
    storage.write_csv(view, path, ["tx_idx", "id"], ["id", "address"])
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    stored = storage.read_csv(spark, path, view.select("id", "address").schema)
    assert [r["id"] for r in stored.collect()] == [first + i for i in range(4)]


def test_transactions_with_their_receipts(spark, receipts):
    creation = (0, "0xT0", "0xFROM", None, 5, 21000, Decimal(8), None, None, Decimal(1), "0x6080", 27, "r", "s", None)
    call = (1, "0xT1", "0xf", "0xTO", 6, 60, None, Decimal(30), Decimal(2), Decimal(0), "0x", 257, "r", "s", [])
    lost = (2, "0xT2", *call[2:])
    blocks = spark.createDataFrame([(7, "0xb", 1000, [creation, call, lost]), (7, "0xa", 999, [lost])],
                                   schemas._s(*[(c, schemas.CHAIN_BLOCKS[c].dataType) for c in ("number", "hash", "timestamp", "transactions")]))
    rows, missing = chain.flatten_transactions(blocks, receipts)
    assert [tuple(r) for r in missing.collect()] == [(7, 2, "0xT2")]
    first, second = sorted(rows.collect(), key=lambda r: r["idx_in_block"])
    get = lambda r: tuple(r[c] for c in ("to", "gas_used", "gas_tip", "gas_fee", "effective_fee", "input_len", "input_first_4bytes",
                                         "is_create", "success", "logs_count", "v", "has_access_list"))
    assert get(first) == (CREATED.lower(), 21000, 0, 8, 8, 2, "0x60800000", True, False, 1, 27, False)
    assert get(second) == ("0xto", 50, 2, 30, 9, 0, "0x00000000", False, True, 3, 1, True)
    assert first["input_last_32bytes"] == "0x" + "6080".rjust(64, "0")
    assert tuple(chain.ingest_progress(rows).first()) == (2, 7)
