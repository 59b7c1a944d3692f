"""Small synthetic source tables covering nulls, duplicates, ties, hot keys and malformed text."""

import json
import random

from chainsieve.schemas import TRANSACTION_EXPORT
from tests.support import START, make_request, transaction

CHAINS = ["ethereum", "ethereum", "polygon", "odd/chain name"]
CHAIN_IDS = ["0x1", "0x1", "0x38", "0x89", "0xfa", "0X1", " 0x1", "1", "", None]
HUB = "0x" + "ab" * 20
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "0",
    " ",
    HUB.upper(),
    f" {HUB} ",
    'zoë "x",\n二',
    "É",
    "é",
    "\U0001f680",
    "～",
]
ADDRESSES = (
    [f"0x{index:040x}" for index in range(130)] + EDGE_CASE_ADDRESSES * 2 + [HUB] * 70
)
NUMBERS = [
    None,
    "",
    "x",
    "0",
    "-3",
    "+4.",
    ".5",
    " 7 ",
    "\t7",
    "1.5e+18",
    "1e999",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1,0",
]
TEXTS = [
    None,
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#",
    "星币",
    "null",
    '""',
]
STORED_TIMESTAMPS = [
    None,
    "",
    "2023-10-15",
    "2023-10-15T19:58:40Z",
    "2023-03-12T02:30:00Z",
    "2023-02-30T00:00:00Z",
    "2023-10-15T24:00:00Z",
    "2023-10-15T19:58:40Z\n",
    "2023-1-5T1:5:4Z",
]
MALFORMED_JSON_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '[{"_id": "w1"}]',
    '{"_id": "w1"',
    '{"_id": "w1"} {}',
    "{}]",
    "{},{}",
]


def build_edge_case_tables() -> dict[str, list]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def random_value() -> str | None:
        return (
            choice(NUMBERS)
            if rng.random() < 0.2
            else str(rng.randrange(1, 1000) * 10 ** choice([0, 15, 17]))
        )

    def random_offset() -> int:
        return choice([-86400, 0, 0, 86400, 1_300_000]) + choice(
            [0, rng.randrange(150), rng.randrange(9000)]
        )

    def random_amounts() -> dict | None:
        return choice(
            [
                None,
                {},
                {"1": None},
                {"1": 1.5, 'k"\n': 1e-7, "": -2e300},
                {"2": rng.random()},
            ]
        )

    def random_counts() -> dict | None:
        return choice([None, {}, {"1": None, "2": 2**40}, {"3": 4}])

    def random_nested_amounts() -> dict | None:
        return choice([None, {}, {"a": random_amounts(), "b": random_amounts()}])

    def make_csv_line() -> str | None:
        parties = [choice(ADDRESSES[:20] + ["", "0", HUB]) for _ in range(2)]
        raw_number = choice(["7", " +7 ", "1.0", "", "9" * 19, "3000000000"])
        fields = [
            choice(["t", "u", ""]),
            raw_number,
            str(START + random_offset()),
            parties[0],
            "21",
            "",
            choice(['a,"b"', "h"]),
        ]
        fields += [parties[1], random_value() or "", choice(["1", "0", raw_number])]
        unquoted = ",".join(fields)
        quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        header = ",".join(TRANSACTION_EXPORT.names)
        return choice(
            [unquoted, quoted] * 6
            + [
                None,
                "",
                "  ",
                "\t",
                header,
                quoted[:-1],
                f" {quoted}",
                f"{unquoted},",
                "," * 9,
            ]
        )

    def make_json_body() -> str | None:
        fields = {
            "_id": choice([f"w{rng.randrange(30, 50)}"] * 8 + [None, 5]),
            "chainId": choice(CHAIN_IDS + [1]),
            "address": choice(ADDRESSES + [["list"]]),
            "balanceInUSD": choice([None, 12, 0.1, "12.5", True, 1e300]),
            "dailyAllTransactions": choice(
                [random_counts(), random_counts(), [1], {"1": "text", "2": 0.5}]
            ),
            "balanceChangeLogs": choice([random_amounts(), random_amounts(), "text"]),
            "lendings": choice([random_nested_amounts(), {"a": 1}]),
            "sync": {"balanceChangeLogs": {}},
            "ADDRESS": False,
            "a.b": 1,
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.9
        }
        return json.dumps(
            sampled_fields, indent=choice([None, 1]), ensure_ascii=choice([True, False])
        )

    def make_wallet(index: int) -> dict:
        return {
            "_id": f"w{index}",
            "chain_id": choice(CHAIN_IDS),
            "address": choice(ADDRESSES),
            "balance_in_usd": choice([None, rng.random()]),
            "daily_all_transactions": random_counts(),
            "daily_number_of_transactions": random_counts(),
            "frequency_of_dapp_transactions_in_each_chain": choice(
                [None, {}, {"0x1": random_counts()}]
            ),
            "balance_change_logs": random_amounts(),
            "lendings": random_nested_amounts(),
        }

    def make_contract(index: int) -> dict:
        return {
            "_id": f"c{index}",
            "chain_id": choice(CHAIN_IDS),
            "address": choice([HUB, None, "token0", "token1"]),
            "name": TEXTS[index % len(TEXTS)],
            "symbol": choice(TEXTS),
            "decimals": choice([None, 0, 18]),
            "price": choice([None, 2.5, 1e-9]),
            "tags": choice([None, [], [choice(TEXTS), "b", "a"]]),
            "abi": choice(
                [
                    None,
                    [],
                    [
                        {"name": None, "type": "constructor"},
                        {"name": choice(TEXTS), "type": "event"},
                    ],
                ]
            ),
        }

    def make_transaction(index: int) -> dict:
        chain = CHAINS[index % len(CHAINS)]
        return transaction(
            f"t{index if chain == 'ethereum' else index // 4}",
            choice(ADDRESSES),
            choice(ADDRESSES),
            random_value(),
            choice([random_offset()] * 15 + [None]),
            chain,
            receipt_status=choice([1] * 6 + [0, None]),
            gas=random_value(),
            gas_price=choice(NUMBERS + ["1000000000000000"] * 30),
            receipt_gas_used=choice([None, "21000", "30000"]),
            hash=choice(TEXTS),
            item_timestamp=choice(STORED_TIMESTAMPS),
        )

    def make_transfer(index: int) -> dict:
        amount = choice(
            [
                random_value(),
                random_value(),
                str(2**256 - 1),
                "9" * 78,
                "9" * 79,
                "007",
                "1\n",
            ]
        )
        row = transaction(
            None,
            choice(ADDRESSES),
            choice(ADDRESSES),
            amount,
            choice([random_offset()] * 9 + [None]),
        )
        keys = {"transaction_hash": f"h{index // 2}", "log_index": index % 2}
        return {
            **row,
            **keys,
            "contract_address": f"token{index % 3}",
            "block_number": choice([None, index]),
        }

    def make_lending_event(index: int) -> dict:
        return {
            "_id": f"e{index}",
            "amount": choice([None, 0.0, 1e59, float("inf"), rng.random()]),
            "block_timestamp": choice([None, START + random_offset()]),
            "contract_address": choice([None, "pool1", "pool2"]),
            "event_type": choice([None, "", "DEPOSIT", "deposit", "dépôt"]),
            "reserve": choice([None, "token0"]),
            "wallet": choice(ADDRESSES),
            "user_address": choice(ADDRESSES),
        }

    def make_screening_request(index: int) -> dict:
        direction = choice(["send"] * 4 + ["recive", "recive", "receive", "", None])
        chain = choice(
            ["ethereum"] * 4 + ["polygon", "fantom", "Polygon", "bsc", "", None]
        )
        return make_request(
            index,
            direction,
            chain,
            choice(ADDRESSES),
            choice(ADDRESSES),
            random_offset(),
        )

    def make_watchlist_entries(count: int) -> list[dict]:
        return [
            {
                "chain": choice(CHAINS + ["fantom"]),
                "user_address": choice(ADDRESSES[120:155]),
            }
            for _ in range(count)
        ]

    single_row_chains = [
        transaction("t0", "a", "a", chain="lone"),
        transaction("t0", None, None, chain="nobody"),
    ]
    return {
        "block_transactions": add_duplicates(
            [make_transaction(index) for index in range(500)]
        )
        + single_row_chains,
        "transaction_lines": [
            {"line_id": index, "chain": choice(CHAINS), "line": make_csv_line()}
            for index in range(200)
        ],
        "token_transfers": add_duplicates(
            [make_transfer(index) for index in range(150)]
        ),
        "lending_events": add_duplicates(
            [make_lending_event(index) for index in range(90)]
        ),
        "screening_requests": add_duplicates(
            [make_screening_request(index) for index in range(300)]
        ),
        "watchlist": make_watchlist_entries(30)
        + [{"chain": "ethereum", "user_address": HUB}] * 2,
        "watchlist_editions": [
            {**entry, "published_at": START + seconds}
            for seconds in (0, 100, 5000, 86400, 10**6)
            for entry in make_watchlist_entries(60)
        ]
        + [{"chain": "polygon", "user_address": None, "published_at": START + 6000}],
        "wallets": [make_wallet(index) for index in range(40)],
        "wallet_documents": [
            {"dump_id": index, "dumped_at": choice([1, 2, 3]), "body": text}
            for index, text in enumerate(
                [make_json_body() for _ in range(100)] + MALFORMED_JSON_BODIES
            )
        ],
        "multichain_wallets": [make_wallet(index) for index in range(30)],
        "smart_contracts": [make_contract(index) for index in range(60)],
        "tokens": [make_contract(index) for index in range(24)],
    }
