"""Pure helpers of the node sources: quantities, ABI results, selectors, rows."""

from decimal import Decimal

from blockframe.sources import node


def test_quantities():
    assert node.qty("0x10") == 16
    assert node.qty(None) is None
    assert node.wei("0xde0b6b3a7640000") == Decimal(10 ** 18)


def test_well_known_selectors():
    assert node.selector("symbol()") == "0x95d89b41"
    assert node.selector("transfer(address,uint256)") == "0xa9059cbb"
    assert node.selector("balanceOf(address)") == "0x70a08231"


def test_abi_results():
    def word(v):
        return format(v, "064x")

    address = "0x" + "ab" * 20
    assert node.abi_uint("0x" + word(1733011200)) == 1733011200
    assert node.abi_address("0x" + "0" * 24 + "ab" * 20) == address
    arr = "0x" + word(32) + word(2) + "0" * 24 + "ab" * 20 + "0" * 24 + "cd" * 20
    assert node.abi_address_array(arr) == [address, "0x" + "cd" * 20]
    assert node.abi_address_array("0x" + word(32) + word(0)) == []
    text = "PT-xUSDQ-26SEP2024".encode()
    s = "0x" + word(32) + word(len(text)) + text.hex().ljust(64, "0")
    assert node.abi_string(s) == "PT-xUSDQ-26SEP2024"


def test_block_number_filled_from_request():
    row = node.block_row({"hash": "0x1", "transactions": []}, 19_400_005)
    assert row[0] == 19_400_005


def test_ranges_cover_half_open_interval():
    parts = node._ranges(10, 25, 10)
    assert [(p.start, p.end) for p in parts] == [(10, 20), (20, 25)]
    assert node._ranges(5, 5, 10) == []


class _Failing:
    # Made up for the test: a node whose every call reverts.
    def call(self, method, params):
        raise node.RpcError(-32000, "execution reverted")


def test_failed_call_drops_market():
    assert node.describe_market(_Failing(), "0x" + "11" * 20) is None


class _Recorded:
    # Made up for the test: a node with one block of two transactions at every even height.
    def batch(self, calls):
        return [self.answer(method, int(params[0], 16)) for method, params in calls]

    def answer(self, method, height):
        if height % 2:
            return None
        if method == "eth_getBlockReceipts":
            return [{"blockNumber": hex(height), "transactionIndex": "0x1", "effectiveGasPrice": hex(10 ** 37),
                     "logs": [{"address": "0xa", "topics": ["0x1", "0x2"], "data": "0x"}, {"address": "0xb"}]}]
        return {"hash": f"0x{height}", "uncles": ["0x5"], "transactions": [
            {"hash": "0x7", "value": "0x10"},
            {"hash": "0x8", "accessList": [{"address": "0xc", "storageKeys": ["0x3"]}, {"address": "0xd"}]}]}


def test_blocks_are_handed_over_in_bounded_arrow_batches(monkeypatch):
    monkeypatch.setattr(node, "connect", lambda options: _Recorded())
    monkeypatch.setattr(node, "spare_modules", lambda: None)  # meant for Python workers, not for this process
    reader = node.NodeBlockReader({"start": 0, "end": 500, "table": "blocks_with_receipts", "missing": "skip"})
    batches = list(reader.read(reader.partitions()[0]))
    assert [b.num_rows for b in batches] == [100, 100, 50]
    rows = [row for b in batches for row in b.to_pylist()]
    assert [(r["number"], r["hash"]) for r in rows] == [(h, f"0x{h}") for h in range(0, 500, 2)]
    last = rows[-1]
    assert (last["miner"], last["difficulty"], last["uncles"]) == (None, None, ["0x5"])
    assert [(t["hash"], t["value"], t["access_list"]) for t in last["transactions"]] == [
        ("0x7", Decimal(16), None),
        ("0x8", None, [{"address": "0xc", "storage_keys": ["0x3"]}, {"address": "0xd", "storage_keys": []}])]
    assert last["receipts"] == [{
        "block_number": 498, "transaction_index": 1, "gas_used": None, "effective_gas_price": Decimal(10 ** 37),
        "status": None, "contract_address": None,
        "logs": [{"address": "0xa", "topics": ["0x1", "0x2"], "data": "0x", "transaction_hash": None},
                 {"address": "0xb", "topics": [], "data": None, "transaction_hash": None}]}]
