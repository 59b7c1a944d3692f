"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def number(expr: str) -> str:
    """Return SQL that casts a decimal string to a finite double, or null if it is invalid."""
    is_decimal = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that casts a string to the given integer type, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS {data_type}) END"


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp({epoch_seconds} * 1000000)"


def normalize_address_sql(address: str) -> str:
    """Return SQL that trims spaces from an address and lowercases its ASCII letters; an empty result becomes null."""
    return f"nullif(translate(trim({address}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


def transaction_legs_sql(transactions: str) -> str:
    """Return SQL that expands each transaction into the sender's outgoing leg and the receiver's incoming leg."""
    return f"""
        SELECT *, 'out' AS direction, from_address AS user_address, to_address AS other FROM {transactions}
        UNION ALL
        SELECT *, 'in', to_address, from_address FROM {transactions}"""


ISO_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"
AMOUNT = number("value")
TRANSACTION_FIELDS = "_id, block_number, block_timestamp, from_address, gas, gas_price, hash, to_address, value, receipt_status"
DISTINCT_TRANSACTIONS = "(SELECT DISTINCT * FROM block_transactions)"
WATCHLIST_ENTRIES = (
    "(SELECT DISTINCT chain, user_address FROM watchlist WHERE user_address <> '')"
)
