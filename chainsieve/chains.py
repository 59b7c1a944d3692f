"""Supported chains and default extraction settings."""

# Maps the chain names used in transactions and watchlists to the hex chain IDs used in documents.
CHAIN_IDS = {
    "ethereum": "0x1",
    "polygon": "0x89",
    "arbitrum": "0xa4b1",
    "fantom": "0xfa",
}

# Token transfers and lending events come from this chain. Its watchlist is the fallback for unknown chain names.
DEFAULT_CHAIN = "ethereum"

# Documents are extracted for Ethereum, BNB Chain and Polygon.
EXTRACT_CHAIN_IDS = ("0x1", "0x38", "0x89")

# Event extraction starts at 2023-10-10 00:00 UTC.
EXTRACT_START_TIMESTAMP = 1696896000

# Row limits for previews and capped extracts.
PREVIEW_ROWS = 5
EXTRACT_ROW_LIMIT = 100_000
