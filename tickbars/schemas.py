"""Explicit schemas for all inputs and stored tables. Schemas are never inferred from files."""

PRICE_TYPE = "decimal(38,9)"

RAW_PRICE_COLUMNS = ("open", "high", "low", "close")
TICK_FIELDS = ("symbol", "timestamp", *RAW_PRICE_COLUMNS, "volume")
LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
RAW_COLUMNS = (*TICK_FIELDS, *LINEAGE_COLUMNS)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
TICK_KEY = ("symbol", "tick_at")
TICK_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
STAGED_COLUMNS = (*TICK_KEY, *TICK_VALUE_COLUMNS, *LINEAGE_COLUMNS)

BAR_KEY = ("symbol", "trade_date")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "total_volume", "tick_count")

_LINEAGE_DDL = "_ingested_at timestamp, _source_file string"
_PRICE_DDL = ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS)

RAW_TICKS = (
    "symbol string, timestamp timestamp, open double, high double, low double, close double, "
    f"volume bigint, {_LINEAGE_DDL}"
)
STAGED_TICKS = (
    f"symbol string, tick_at timestamp, {_PRICE_DDL}, volume bigint, {_LINEAGE_DDL}"
)
DAILY_BARS = f"symbol string, trade_date date, {_PRICE_DDL}, total_volume bigint, tick_count bigint"
DAILY_PRICES = (
    f"{DAILY_BARS}, intraday_return_pct {PRICE_TYPE}, close_price_7d_avg {PRICE_TYPE}"
)
QUARANTINE = "line_id bigint, dt date, reason string, field string, line string"

LANDING_LINES = "line_id bigint, dt date, line string"
API_RESPONSES = "response_id bigint, run_date date, attempt int, request_symbol string, status int, body string"
LISTINGS = (
    "symbol string, issuer string, venue string, sector string, peer_group string, "
    "listed_on date, delisted_on date"
)
MARKET_CALENDAR = "cal_date date, session_open timestamp, session_close timestamp"
CORPORATE_ACTIONS = "action_id bigint, symbol string, kind string, ex_date date, ratio double, new_symbol string"
VENDOR_SPLITS = "entry_id bigint, symbol string, ex_date date, ratio double"
TICK_REVIEWS = "review_id bigint, symbol string, tick_at timestamp, is_bad boolean"
