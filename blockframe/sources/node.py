"""Read raw chain data from an Ethereum node over JSON-RPC, on the executors.

Two Spark data sources and one distributed lookup:

* ``node_logs`` reads ``eth_getLogs`` for ``[start, end)`` in pages of
  ``page_size`` heights, one input partition per page, optionally filtered by
  emitter address and topic 0 (options, so the node filters before sending).
  An empty range gives no rows.
* ``node_blocks`` reads blocks with their full transactions (``table=blocks``)
  or their receipts (``table=receipts``) for ``[start, end)``, one input
  partition per ``range_size`` heights.  A block the node lacks is an error
  unless ``missing=skip``; a block without a number takes the requested one.
  ``table=blocks_with_receipts`` adds each block's receipts as an array in
  the same task, so no join is needed to pair them.  Receipts come from
  ``eth_getBlockReceipts``; when the node does not offer that method, each
  transaction's receipt is read on its own.
* ``market_metadata`` runs the five contract calls that describe a yield
  market (expiry, reward tokens, its SY/PT/YT tokens, the SY's yield token and
  the PT's symbol) for every distinct market of a DataFrame, inside
  ``mapInPandas``.  A market with any failed call gets no row.

Rows come out in the declared raw-table schemas, so every job of the library
reads node output and stored Parquet alike.  Spark's driver only plans the
partitions; all node traffic happens in tasks, in batched requests.

The node is the ``node`` option (an ``http(s)`` JSON-RPC address).  The
``client`` option may instead name an importable factory ``module:callable``
that takes the options and returns an object with ``call(method, params)`` and
``batch(calls)``, for authenticated gateways or recorded responses.
"""

from __future__ import annotations

import gc
import importlib
import json
import time
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache
from itertools import accumulate, chain, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, StructField, StructType

from blockframe import schemas
from blockframe.functions.checksum import keccak256
from blockframe.session import ship_package

DEFAULT_PAGE_SIZE = 2_000
DEFAULT_RANGE_SIZE = 1_000
DEFAULT_BATCH_SIZE = 100

#: Blocks or receipts handed to Spark at once; a busy block has hundreds of transactions and logs.
ROWS_AT_ONCE = 100


class RpcError(RuntimeError):
    """An error answer of the node (``code`` as the node sent it)."""

    def __init__(self, code, message):
        super().__init__(f"node error {code}: {message}")
        self.code = code


class JsonRpcClient:
    """Minimal JSON-RPC 2.0 client over HTTP with retries on transport errors."""

    def __init__(self, url: str, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0):
        self.url = url
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def _post(self, payload):
        body = json.dumps(payload).encode()
        request = urllib.request.Request(self.url, body, {"Content-Type": "application/json"})
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return json.loads(response.read())
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff * (2 ** attempt))

    @staticmethod
    def _result(answer):
        if answer.get("error"):
            raise RpcError(answer["error"].get("code"), answer["error"].get("message"))
        return answer.get("result")

    def call(self, method: str, params: list):
        return self._result(self._post({"jsonrpc": "2.0", "id": 1, "method": method, "params": params}))

    def batch(self, calls: Sequence[tuple[str, list]]) -> list:
        if not calls:
            return []
        payload = [{"jsonrpc": "2.0", "id": i, "method": m, "params": p} for i, (m, p) in enumerate(calls)]
        answers = {a["id"]: a for a in self._post(payload)}
        return [self._result(answers[i]) for i in range(len(calls))]


def connect(options: dict):
    """The node client the options name (see the module docstring)."""
    factory = options.get("client")
    if factory:
        module, _, attr = factory.partition(":")
        return getattr(importlib.import_module(module), attr)(dict(options))
    if not options.get("node"):
        raise ValueError("a node source needs the 'node' option (JSON-RPC address) or 'client'")
    return JsonRpcClient(options["node"], float(options.get("timeout", 30)), int(options.get("retries", 3)))


# Hex quantities -------------------------------------------------------------

def qty(value) -> int | None:
    """A JSON-RPC quantity (``0x``-hex string or integer) as an int."""
    if value is None:
        return None
    return int(value, 16) if isinstance(value, str) else int(value)


def wei(value) -> Decimal | None:
    v = qty(value)
    return None if v is None else Decimal(v)


def _batched(calls: list, size: int) -> Iterator[list]:
    for i in range(0, len(calls), size):
        yield calls[i:i + size]


# Logs -----------------------------------------------------------------------

@dataclass(frozen=True)
class HeightRange(InputPartition):
    start: int
    end: int


def _ranges(start: int, end: int, size: int) -> list[HeightRange]:
    return [HeightRange(lo, min(lo + size, end)) for lo in range(start, end, size)]


def log_row(log: dict) -> tuple:
    return (qty(log.get("blockNumber")), qty(log.get("logIndex")), log.get("address"),
            log.get("transactionHash"), list(log.get("topics") or []), log.get("data"),
            log.get("removed"))


class NodeLogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.start = int(options["start"])
        self.end = int(options["end"])
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        addresses = options.get("address")
        self.addresses = [a.strip().lower() for a in addresses.split(",")] if addresses else None
        self.topic0 = options.get("topic0") or None

    def partitions(self):
        return _ranges(self.start, self.end, self.page_size)

    def read(self, partition: HeightRange):
        if partition.start >= partition.end:
            return
        query = {"fromBlock": hex(partition.start), "toBlock": hex(partition.end - 1)}
        if self.addresses:
            query["address"] = self.addresses
        if self.topic0:
            query["topics"] = [self.topic0]
        for log in connect(self.options).call("eth_getLogs", [query]) or []:
            yield log_row(log)


class NodeLogSource(DataSource):
    """``spark.read.format("node_logs")``: logs of ``[start, end)`` from a node."""

    @classmethod
    def name(cls):
        return "node_logs"

    def schema(self):
        return schemas.CHAIN_LOGS

    def reader(self, schema):
        return NodeLogReader(self.options)


# Blocks and receipts --------------------------------------------------------

def _access_list(items):
    if items is None:
        return None
    return [(i.get("address"), list(i.get("storageKeys") or [])) for i in items]


def transaction_row(tx: dict) -> tuple:
    return (qty(tx.get("transactionIndex")), tx.get("hash"), tx.get("from"), tx.get("to"),
            qty(tx.get("nonce")), qty(tx.get("gas")), wei(tx.get("gasPrice")), wei(tx.get("maxFeePerGas")),
            wei(tx.get("maxPriorityFeePerGas")), wei(tx.get("value")), tx.get("input"), qty(tx.get("v")),
            tx.get("r"), tx.get("s"), _access_list(tx.get("accessList")))


def block_row(block: dict, height: int) -> tuple:
    number = qty(block.get("number"))
    return (height if number is None else number, block.get("hash"), block.get("parentHash"),
            block.get("nonce"), block.get("stateRoot"), block.get("transactionsRoot"),
            block.get("receiptsRoot"), block.get("miner"), qty(block.get("gasLimit")),
            qty(block.get("gasUsed")), wei(block.get("baseFeePerGas")), qty(block.get("timestamp")),
            block.get("mixHash"), wei(block.get("difficulty")), wei(block.get("totalDifficulty")),
            list(block.get("uncles") or []), block.get("sha3Uncles"),
            [transaction_row(tx) for tx in block.get("transactions") or []])


def receipt_row(receipt: dict) -> tuple:
    logs = [(lg.get("address"), list(lg.get("topics") or []), lg.get("data"), lg.get("transactionHash"))
            for lg in receipt.get("logs") or []]
    return (qty(receipt.get("blockNumber")), qty(receipt.get("transactionIndex")), qty(receipt.get("gasUsed")),
            wei(receipt.get("effectiveGasPrice")), qty(receipt.get("status")),
            receipt.get("contractAddress"), logs)


def arrow_array(values: Sequence, kind: DataType) -> pa.Array:
    """Values of one of the raw block tables' types, rows as tuples, as an Arrow array built column by column."""
    if isinstance(kind, StructType):
        columns = zip(*values) if values else [()] * len(kind)
        return pa.StructArray.from_arrays([arrow_array(c, f.dataType) for c, f in zip(columns, kind)], kind.names)
    if isinstance(kind, ArrayType):
        ends = list(accumulate((len(v or ()) for v in values), initial=0))
        starts = [None if v is None else start for v, start in zip(values, ends)]
        items = arrow_array(list(chain.from_iterable(v for v in values if v)), kind.elementType)
        return pa.ListArray.from_arrays(pa.array([*starts, ends[-1]], pa.int32()), items)
    if isinstance(kind, DecimalType):
        return pa.array(values, pa.decimal128(kind.precision, kind.scale))
    if isinstance(kind, LongType):
        return pa.array(values, pa.int64())
    return pa.array([None if v is None else str(v) for v in values], pa.string())


@cache
def spare_modules() -> None:
    """Leave what this Python worker has loaded out of later garbage collections.

    Spark collects garbage after every task, which takes longer than reading a short range.
    """
    gc.freeze()


def block_schema(table: str) -> StructType:
    """The columns of ``table=blocks``, ``receipts`` or ``blocks_with_receipts``."""
    if table == "receipts":
        return schemas.CHAIN_RECEIPTS
    if table == "blocks_with_receipts":
        return StructType(schemas.CHAIN_BLOCKS.fields + [StructField("receipts", ArrayType(schemas.CHAIN_RECEIPTS))])
    return schemas.CHAIN_BLOCKS


class NodeBlockReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.table = options.get("table", "blocks")
        self.start = int(options["start"])
        self.end = int(options["end"])
        self.range_size = int(options.get("range_size", DEFAULT_RANGE_SIZE))
        self.batch_size = int(options.get("batch_size", DEFAULT_BATCH_SIZE))
        self.skip_missing = options.get("missing", "error") == "skip"

    def partitions(self):
        return _ranges(self.start, self.end, self.range_size)

    def _blocks(self, client, heights: list[int], full: bool) -> Iterator[tuple[int, dict]]:
        for chunk in _batched(heights, self.batch_size):
            answers = client.batch([("eth_getBlockByNumber", [hex(h), full]) for h in chunk])
            for h, block in zip(chunk, answers):
                if block is None:
                    if self.skip_missing:
                        continue
                    raise LookupError(f"the node has no block {h}")
                yield h, block

    def _receipts(self, client, heights: list[int]) -> Iterator[dict]:
        for chunk in _batched(heights, self.batch_size):
            try:
                answers = client.batch([("eth_getBlockReceipts", [hex(h)]) for h in chunk])
            except RpcError:
                answers = [None] * len(chunk)
            for h, receipts in zip(chunk, answers):
                if receipts is None:
                    receipts = self._receipts_one_by_one(client, h)
                yield from receipts

    def _receipts_one_by_one(self, client, height: int) -> list[dict]:
        found = list(self._blocks(client, [height], False))
        if not found:
            return []
        hashes = found[0][1].get("transactions") or []
        receipts = []
        for chunk in _batched(hashes, self.batch_size):
            for tx_hash, receipt in zip(chunk, client.batch([("eth_getTransactionReceipt", [t]) for t in chunk])):
                if receipt is None:
                    if self.skip_missing:
                        continue
                    raise LookupError(f"the node has no receipt for {tx_hash}")
                receipts.append(receipt)
        return receipts

    def read(self, partition: HeightRange) -> Iterator[pa.RecordBatch]:
        rows, schema = self._rows(partition), block_schema(self.table)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_struct_array(arrow_array(some, schema))
        spare_modules()

    def _rows(self, partition: HeightRange) -> Iterator[tuple]:
        client = connect(self.options)
        heights = list(range(partition.start, partition.end))
        if self.table == "receipts":
            for receipt in self._receipts(client, heights):
                yield receipt_row(receipt)
        elif self.table == "blocks_with_receipts":
            for chunk in _batched(heights, self.batch_size):
                blocks = list(self._blocks(client, chunk, True))
                receipts: dict[int, list] = {}
                for receipt in self._receipts(client, [h for h, _ in blocks]):
                    receipts.setdefault(qty(receipt.get("blockNumber")), []).append(receipt_row(receipt))
                for h, block in blocks:
                    row = block_row(block, h)
                    yield row + (receipts.get(row[0], []),)
        else:
            for h, block in self._blocks(client, heights, True):
                yield block_row(block, h)


class NodeBlockSource(DataSource):
    """``spark.read.format("node_blocks")``: blocks or receipts of ``[start, end)``."""

    @classmethod
    def name(cls):
        return "node_blocks"

    def schema(self):
        return block_schema(self.options.get("table", "blocks"))

    def reader(self, schema):
        return NodeBlockReader(self.options)


def register(spark: SparkSession) -> None:
    """Register both node sources with the session (and ship this package)."""
    ship_package(spark)
    spark.dataSource.register(NodeLogSource)
    spark.dataSource.register(NodeBlockSource)


def read_logs(spark: SparkSession, start: int, end: int, page_size: int = DEFAULT_PAGE_SIZE,
              address: Sequence[str] | None = None, topic0: str | None = None, **options) -> DataFrame:
    """Logs of heights ``[start, end)`` as the raw log table, one partition per page."""
    register(spark)
    reader = (spark.read.format("node_logs").option("start", start).option("end", end)
              .option("page_size", page_size))
    if address:
        reader = reader.option("address", ",".join(address))
    if topic0:
        reader = reader.option("topic0", topic0)
    return reader.options(**{k: str(v) for k, v in options.items()}).load()


def read_blocks(spark: SparkSession, start: int, end: int, table: str = "blocks",
                range_size: int = DEFAULT_RANGE_SIZE, **options) -> DataFrame:
    """Blocks (or receipts) of heights ``[start, end)``, one partition per height range."""
    register(spark)
    return (spark.read.format("node_blocks").option("start", start).option("end", end)
            .option("table", table).option("range_size", range_size)
            .options(**{k: str(v) for k, v in options.items()}).load())


# Contract calls -------------------------------------------------------------

def selector(signature: str) -> str:
    """The 4-byte function selector of a signature such as ``expiry()``."""
    return "0x" + keccak256([signature.encode()])[0][:4].hex()


# The five calls that describe a yield market, in the order they are made.
MARKET_CALLS = ("expiry()", "getRewardTokens()", "readTokens()", "yieldToken()", "symbol()")


def _words(result: str) -> list[str]:
    body = result[2:] if result.startswith("0x") else result
    if len(body) % 64:
        raise ValueError("call result is not whole words")
    return [body[i:i + 64] for i in range(0, len(body), 64)]


def abi_uint(result: str, index: int = 0) -> int:
    return int(_words(result)[index], 16)


def abi_address(result: str, index: int = 0) -> str:
    return "0x" + _words(result)[index][24:]


def abi_address_array(result: str) -> list[str]:
    words = _words(result)
    head = int(words[0], 16) // 32
    count = int(words[head], 16)
    return ["0x" + w[24:] for w in words[head + 1:head + 1 + count]]


def abi_string(result: str) -> str:
    words = _words(result)
    head = int(words[0], 16) // 32
    length = int(words[head], 16)
    return bytes.fromhex("".join(words[head + 1:])[:2 * length]).decode("utf-8")


def describe_market(client, market: str) -> tuple | None:
    """(market, expiry, reward tokens, SY, YT, PT symbol, SY yield token), or None."""
    sel = {sig: selector(sig) for sig in MARKET_CALLS}

    def eth_call(to, sig):
        return client.call("eth_call", [{"to": to, "data": sel[sig]}, "latest"])

    try:
        expiry = abi_uint(eth_call(market, "expiry()"))
        rewards = abi_address_array(eth_call(market, "getRewardTokens()"))
        tokens = eth_call(market, "readTokens()")
        sy, pt, yt = abi_address(tokens, 0), abi_address(tokens, 1), abi_address(tokens, 2)
        yield_token = abi_address(eth_call(sy, "yieldToken()"))
        symbol = abi_string(eth_call(pt, "symbol()"))
    except (RpcError, ValueError, LookupError, TypeError, UnicodeDecodeError, IndexError):
        return None
    return market, expiry, rewards, sy, yt, symbol, yield_token


def market_metadata(markets: DataFrame, column: str = "market_address", **options) -> DataFrame:
    """Look up every distinct market of ``markets[column]`` on the node.

    The distinct step is a shuffle on the address, so each market is called
    once, by exactly one task; the output has the ``market_info`` schema.
    """
    ship_package(markets.sparkSession)
    opts = {k: str(v) for k, v in options.items()}

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = connect(opts)
        for pdf in batches:
            rows = [describe_market(client, m) for m in pdf[column] if m is not None]
            rows = [r for r in rows if r is not None]
            yield pd.DataFrame(rows, columns=[f.name for f in schemas.MARKET_INFO.fields])

    distinct = markets.select(markets[column]).where(markets[column].isNotNull()).distinct()
    return distinct.mapInPandas(lookup, schemas.MARKET_INFO)
