"""Constants shared by the feed, the log and the stores."""

# The topic that the listeners read, and the one that some producers write to instead.
QUOTE_TOPIC = "crypto-topic"
PRICE_TOPIC = "crypto_price"

# The message field used as the row key, and the fallback key when that field is missing.
KEY_FIELD = "time_exchange"
DEFAULT_ROW_KEY = "default_row_key"

# The message fields stored with the key, in the column order of the keyed table.
PAYLOAD_FIELDS = (
    "ask_price",
    "ask_size",
    "bid_price",
    "bid_size",
    "symbol_id",
    "sequence",
    "type",
)
KEYED_COLUMNS = ("row_key", *PAYLOAD_FIELDS)

# The payload fields that must be strings or null. All others may hold any JSON value.
LABEL_FIELDS = ("symbol_id", "type")

# The column family of the payload fields in the wide-column table.
COLUMN_FAMILY = "cf1"

# Values of the ``type`` field.
QUOTE = "quote"
TRADE = "trade"
HEARTBEAT = "heartbeat"

# Placeholder in reports for the venue or pair of a symbol missing from the feed's symbol list.
UNLISTED = "?"
