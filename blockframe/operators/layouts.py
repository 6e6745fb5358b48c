"""Event layouts: which topic or word feeds each typed column.

A layout is plain data.  ``decode.decode_events`` turns a set of layouts into
one ``select`` of built-in expressions over a whole log table.

Field sources are ``t1``..``t3`` (topics after topic 0) and ``w0``.. (data
words).  Field kinds:

``address``  low 20 bytes, top 12 bytes must be zero
``u32``      unsigned, below 2**32, as BIGINT
``u63``      unsigned, at most 2**63 - 1, as BIGINT
``u128``     unsigned, below 2**128, as DOUBLE
``u256``     any unsigned word, as DOUBLE
``i128``     two's complement in [-2**127, 2**127), as DOUBLE
``-i128``    the same, negated (0 stays 0)
``i32``      two's complement in [-2**31, 2**31), as INT
``x96``      any unsigned word times 2**-96, as DOUBLE
``e18s``     any two's-complement word times 1e-18, as DOUBLE
``e18u``     any unsigned word times 1e-18, as DOUBLE
``zero_in``  the word if topic 1 is the zero address (V2 LP mint)
``zero_out`` the word if topic 2 is the zero address (V2 LP burn)
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Layout:
    action: str
    topic0: str
    fields: tuple[tuple[str, str, str], ...]  # (column, source, kind)
    checks: tuple[tuple[str, str], ...] = ()  # extra (source, kind) validations


# Event signature hashes (keccak-256 of the event signature), as topic 0.
PAIR_CREATED = "0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9"
V2_SYNC = "0x1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1"
V2_SWAP = "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
V2_MINT = "0x4c209b5fc8ad50758f13e2e1088ba56a560dff690a1c6fef26394f4c03821c4f"
APPROVAL = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
V2_BURN = "0xdccd412f0b1252819cb1fd330b93224ca42612892bb3f4f789976e6d81936496"
POOL_CREATED = "0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118"
V3_INITIALIZE = "0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95"
V3_FLASH = "0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633"
V3_COLLECT = "0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0"
V3_SWAP = "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"
V3_MINT = "0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde"
V3_BURN = "0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c"
CREATE_NEW_MARKET = "0xae811fae25e2770b6bd1dcb1475657e8c3a976f91d1ebf081271db08eef920af"
MARKET_MINT = "0xb4c03061fb5b7fed76389d5af8f2e0ddb09f8c70d1333abbb62582835e10accb"
MARKET_SWAP = "0x829000a5bc6a12d46e30cdcecd7c56b1efd88f6d7d059da6734a04f3764557c4"
MARKET_RATE = "0x5c0e21d57bb4cf91d8fe238d6f92e2685a695371b19209afcce6217b478f83e1"
MARKET_BURN = "0x4cf25bc1d991c17529c25213d3cc0cda295eeaad5f13f361969b12ea48015f90"
MARKET_REWARDS = "0x78d61a0c27b13f43911095f9f356f14daa3cd8b125eea1aa22421245e90e813d"

CREATION_TOPICS = (PAIR_CREATED, POOL_CREATED, CREATE_NEW_MARKET)


# Factory events: one layout each, no action column.
V2_FACTORY = (
    Layout("PairCreated", PAIR_CREATED, (
        ("token0", "t1", "address"), ("token1", "t2", "address"),
        ("pair", "w0", "address"), ("all_pair_count", "w1", "u63"),
    )),
)

V3_FACTORY = (
    Layout("PoolCreated", POOL_CREATED, (
        ("token0", "t1", "address"), ("token1", "t2", "address"),
        ("fee", "t3", "u32"), ("tick_spacing", "w0", "u32"), ("pair", "w1", "address"),
    )),
)

MARKET_FACTORY = (
    Layout("CreateNewMarket", CREATE_NEW_MARKET, (
        ("market_address", "t1", "address"), ("pt_address", "t2", "address"),
        ("scalar", "w0", "e18s"), ("anchor", "w1", "e18s"), ("fee_rate", "w2", "e18u"),
    )),
)

# Constant-product pair events.
V2_PAIR = (
    Layout("Sync", V2_SYNC, (("reserve0", "w0", "u128"), ("reserve1", "w1", "u128"))),
    Layout("Swap", V2_SWAP, (
        ("sender", "t1", "address"), ("to", "t2", "address"),
        ("amount0_in", "w0", "u128"), ("amount1_in", "w1", "u128"),
        ("amount0_out", "w2", "u128"), ("amount1_out", "w3", "u128"),
    )),
    Layout("Transfer", TRANSFER, (
        ("value_in", "w0", "zero_in"), ("value_out", "w0", "zero_out"),
    ), checks=(("t1", "address"), ("t2", "address"), ("w0", "u128"))),
    Layout("Mint", V2_MINT, (
        ("sender", "t1", "address"), ("amount0_in", "w0", "u128"), ("amount1_in", "w1", "u128"),
    )),
    Layout("Approval", APPROVAL, (("sender", "t1", "address"), ("to", "t2", "address"))),
    Layout("Burn", V2_BURN, (
        ("sender", "t1", "address"), ("to", "t2", "address"),
        ("amount0_out", "w0", "u128"), ("amount1_out", "w1", "u128"),
    )),
)

# Concentrated-liquidity pool events.
V3_POOL = (
    Layout("Initialize", V3_INITIALIZE, (("price", "w0", "x96"), ("tick_lower", "w1", "i32"))),
    Layout("Flash", V3_FLASH, (
        ("sender", "t1", "address"), ("to", "t2", "address"),
        ("fee0", "w2", "i128"), ("fee1", "w3", "i128"),
    )),
    Layout("Collect", V3_COLLECT, (
        ("sender", "t1", "address"), ("to", "w0", "address"),
        ("tick_lower", "t2", "i32"), ("tick_upper", "t3", "i32"),
        ("fee0", "w1", "-i128"), ("fee1", "w2", "-i128"),
    )),
    Layout("Swap", V3_SWAP, (
        ("sender", "t1", "address"), ("to", "t2", "address"),
        ("amount0", "w0", "i128"), ("amount1", "w1", "i128"),
        ("price", "w2", "x96"), ("tick_lower", "w4", "i32"),
    )),
    Layout("Mint", V3_MINT, (
        ("sender", "w0", "address"), ("to", "t1", "address"),
        ("tick_lower", "t2", "i32"), ("tick_upper", "t3", "i32"),
        ("value", "w1", "i128"), ("amount0", "w2", "i128"), ("amount1", "w3", "i128"),
    )),
    Layout("Burn", V3_BURN, (
        ("sender", "t1", "address"), ("tick_lower", "t2", "i32"), ("tick_upper", "t3", "i32"),
        ("value", "w0", "-i128"), ("amount0", "w1", "-i128"), ("amount1", "w2", "-i128"),
    )),
)

# The same with the active liquidity after each swap, which only some jobs need.
V3_POOL_DEPTH = tuple(replace(x, fields=(*x.fields, ("depth", "w3", "u256"))) if x.action == "Swap" else x for x in V3_POOL)

# Yield-market events.
MARKET = (
    Layout("Mint", MARKET_MINT, (
        ("to", "t1", "address"), ("value", "w0", "i128"),
        ("tt_value", "w1", "i128"), ("pt_value", "w2", "i128"),
    )),
    Layout("Swap", MARKET_SWAP, (
        ("sender", "t1", "address"), ("to", "t2", "address"),
        ("pt_value", "w0", "i128"), ("tt_value", "w1", "i128"),
        ("fee1", "w2", "u128"), ("fee2", "w3", "u128"),
    )),
    Layout("Rate", MARKET_RATE, (("ln_fee_rate", "w0", "i128"),)),
    Layout("Burn", MARKET_BURN, (
        ("to", "t1", "address"), ("value", "w0", "-i128"),
        ("tt_value", "w1", "-i128"), ("pt_value", "w2", "-i128"),
    )),
    Layout("Rewards", MARKET_REWARDS, (("to", "t1", "address"),)),
    Layout("Transfer", TRANSFER, (("sender", "t1", "address"), ("to", "t2", "address"))),
    Layout("Approval", APPROVAL, (("sender", "t1", "address"), ("to", "t2", "address"))),
)

# Output columns and types of each decoded table, after the log key.
V2_FACTORY_COLUMNS = (("token0", "string"), ("token1", "string"), ("pair", "string"),
                      ("all_pair_count", "bigint"))
V3_FACTORY_COLUMNS = (("token0", "string"), ("token1", "string"), ("pair", "string"),
                      ("fee", "bigint"), ("tick_spacing", "bigint"))
MARKET_FACTORY_COLUMNS = (("pt_address", "string"), ("market_address", "string"),
                          ("scalar", "double"), ("anchor", "double"), ("fee_rate", "double"))
V2_PAIR_COLUMNS = (("action", "string"), ("sender", "string"), ("to", "string"),
                   ("value_in", "double"), ("value_out", "double"),
                   ("amount0_in", "double"), ("amount1_in", "double"),
                   ("amount0_out", "double"), ("amount1_out", "double"),
                   ("reserve0", "double"), ("reserve1", "double"))
V3_POOL_COLUMNS = (("action", "string"), ("sender", "string"), ("to", "string"),
                   ("tick_lower", "int"), ("tick_upper", "int"), ("value", "double"),
                   ("amount0", "double"), ("amount1", "double"),
                   ("fee0", "double"), ("fee1", "double"), ("price", "double"))
MARKET_COLUMNS = (("action", "string"), ("sender", "string"), ("to", "string"),
                  ("value", "double"), ("pt_value", "double"), ("tt_value", "double"),
                  ("fee1", "double"), ("fee2", "double"), ("ln_fee_rate", "double"))
