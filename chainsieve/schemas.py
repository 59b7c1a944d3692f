"""Explicit schemas for the source tables and the feature table. Columns are declared in export order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
STRINGS = ArrayType(STRING)
INTS = ArrayType(INT)
LONGS = ArrayType(LONG)
DOUBLES = ArrayType(DOUBLE)
COUNTS = MapType(STRING, LONG)
AMOUNTS = MapType(STRING, DOUBLE)
NESTED_COUNTS = MapType(STRING, COUNTS)
NESTED_AMOUNTS = MapType(STRING, AMOUNTS)


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from the fields of ``base_schemas``, followed by ``columns``."""
    base_columns = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_columns | columns).items()
        ]
    )


CHAIN = make_schema(chain=STRING)

BLOCK_TRANSACTIONS = make_schema(
    _id=STRING,
    chain=STRING,
    type=STRING,
    hash=STRING,
    nonce=LONG,
    transaction_index=INT,
    from_address=STRING,
    to_address=STRING,
    value=STRING,
    gas=STRING,
    gas_price=STRING,
    input=STRING,
    block_timestamp=LONG,
    block_number=LONG,
    block_hash=STRING,
    receipt_cumulative_gas_used=STRING,
    receipt_gas_used=STRING,
    receipt_contract_address=STRING,
    receipt_root=STRING,
    receipt_status=INT,
    item_timestamp=STRING,
)

TRANSACTION_EXPORT = make_schema(
    _id=STRING,
    block_number=LONG,
    block_timestamp=LONG,
    from_address=STRING,
    gas=STRING,
    gas_price=STRING,
    hash=STRING,
    to_address=STRING,
    value=STRING,
    receipt_status=INT,
)

TRANSACTION_LINES = make_schema(line_id=LONG, chain=STRING, line=STRING)

TOKEN_TRANSFERS = make_schema(
    transaction_hash=STRING,
    log_index=INT,
    block_number=LONG,
    block_timestamp=LONG,
    contract_address=STRING,
    from_address=STRING,
    to_address=STRING,
    value=STRING,
)

LENDING_EVENTS = make_schema(
    _id=STRING,
    amount=DOUBLE,
    block_timestamp=LONG,
    contract_address=STRING,
    event_type=STRING,
    reserve=STRING,
    transaction_hash=STRING,
    type=STRING,
    user_address=STRING,
    wallet=STRING,
)

SCREENING_REQUESTS = make_schema(
    request_id=LONG,
    received_at=LONG,
    user_address=STRING,
    transaction=STRING,
    space=STRING,
    with_user=STRING,
)

WATCHLIST = make_schema(user_address=STRING, chain=STRING)

WATCHLIST_EDITIONS = make_schema(WATCHLIST, published_at=LONG)

WALLETS = make_schema(
    _id=STRING,
    chain_id=STRING,
    address=STRING,
    daily_all_transactions=COUNTS,
    balance_in_usd=DOUBLE,
    borrow_token_change_logs=NESTED_AMOUNTS,
    deposit_tokens=AMOUNTS,
    tokens=AMOUNTS,
    lendings=NESTED_AMOUNTS,
    token_change_logs=NESTED_AMOUNTS,
    deposit_token_change_logs=NESTED_AMOUNTS,
    deposit_in_usd=DOUBLE,
    borrow_change_logs=AMOUNTS,
    borrow_in_usd=DOUBLE,
    balance_change_logs=AMOUNTS,
    deposit_change_logs=AMOUNTS,
    daily_transaction_amounts=AMOUNTS,
    daily_number_of_transactions=COUNTS,
    frequency_of_dapp_transactions=COUNTS,
)

WALLET_DOCUMENTS = make_schema(dump_id=LONG, dumped_at=LONG, body=STRING)

MULTICHAIN_WALLETS = make_schema(
    _id=STRING,
    address=STRING,
    daily_number_of_transactions=COUNTS,
    daily_transaction_amounts=AMOUNTS,
    balance_in_usd=DOUBLE,
    balance_change_logs=AMOUNTS,
    tokens=AMOUNTS,
    token_change_logs=NESTED_AMOUNTS,
    deposit_in_usd=DOUBLE,
    deposit_tokens=AMOUNTS,
    deposit_token_change_logs=NESTED_AMOUNTS,
    borrow_in_usd=DOUBLE,
    borrow_tokens=AMOUNTS,
    borrow_token_change_logs=NESTED_AMOUNTS,
    lendings=NESTED_AMOUNTS,
    daily_number_of_transactions_in_each_chain=NESTED_COUNTS,
    daily_transaction_amounts_in_each_chain=NESTED_AMOUNTS,
    frequency_of_dapp_transactions=COUNTS,
    frequency_of_dapp_transactions_in_each_chain=NESTED_COUNTS,
    deposit_change_logs=AMOUNTS,
    borrow_change_logs=AMOUNTS,
)

SMART_CONTRACTS = make_schema(
    _id=STRING,
    address=STRING,
    abi=ArrayType(make_schema(name=STRING, type=STRING)),
    tags=STRINGS,
    name=STRING,
    symbol=STRING,
    decimals=INT,
    categories=STRINGS,
    market_cap=DOUBLE,
    total_supply=DOUBLE,
    trading_volume=DOUBLE,
    price=DOUBLE,
    number_of_holders=LONG,
    last_updated_at=LONG,
    key_abi=STRING,
    exchanges=STRINGS,
    id_coingecko=STRING,
    img_url=STRING,
    chain_id=STRING,
    price_change_logs=AMOUNTS,
    number_of_last_day_calls=LONG,
    number_of_daily_calls=COUNTS,
    number_of_this_month_calls=LONG,
    number_of_last_day_active_users=LONG,
    number_of_daily_active_users=COUNTS,
    token_daily_transfers=COUNTS,
)

TOKENS = make_schema(
    _id=STRING,
    address=STRING,
    decimals=INT,
    id=STRING,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    name=STRING,
    price=DOUBLE,
    symbol=STRING,
    total_volume=DOUBLE,
)

TABLES = {
    "block_transactions": BLOCK_TRANSACTIONS,
    "transaction_lines": TRANSACTION_LINES,
    "token_transfers": TOKEN_TRANSFERS,
    "lending_events": LENDING_EVENTS,
    "screening_requests": SCREENING_REQUESTS,
    "watchlist": WATCHLIST,
    "watchlist_editions": WATCHLIST_EDITIONS,
    "wallets": WALLETS,
    "wallet_documents": WALLET_DOCUMENTS,
    "multichain_wallets": MULTICHAIN_WALLETS,
    "smart_contracts": SMART_CONTRACTS,
    "tokens": TOKENS,
}

ADDRESS_FEATURES = make_schema(
    user_address=STRING,
    user_in_degree=LONG,
    user_out_degree=LONG,
    user_unique_in_degree=LONG,
    user_unique_out_degree=LONG,
    user_mean_in=DOUBLE,
    user_mean_out=DOUBLE,
    user_stddev_in=DOUBLE,
    user_stddev_out=DOUBLE,
    num_in_transactions_per_timestamp=DOUBLE,
    num_out_transactions_per_timestamp=DOUBLE,
    in_transaction_rate=DOUBLE,
    out_transaction_rate=DOUBLE,
    balance=DOUBLE,
    in_velocity=DOUBLE,
    out_velocity=DOUBLE,
    in_acceleration=DOUBLE,
    out_acceleration=DOUBLE,
)

FEATURES = tuple(ADDRESS_FEATURES.names[1:])

# Collections whose documents use camelCase keys, and the acronyms that are uppercased in those keys.
CAMEL_CASE_TABLES = ("wallets", "multichain_wallets", "smart_contracts")
ACRONYMS = ("usd", "abi")


def source_key(table: str, column: str) -> str:
    """Map a column name to its key in the source documents, e.g. ``balance_in_usd`` to ``balanceInUSD``."""
    if (table, column) == ("lending_events", "user_address"):
        return "user"
    if table not in CAMEL_CASE_TABLES or column == "_id":
        return column
    first, *rest = column.split("_")
    return first + "".join(
        word.upper() if word in ACRONYMS else word.capitalize() for word in rest
    )
