"""Column expressions and feature-name lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainsleuth.sources.tables import EXPORT_FEATURE_FIELDS

# The 37 raw feature columns of a feature row, in export order.
RAW_FEATURE_COLUMNS = [n for n, _ in EXPORT_FEATURE_FIELDS]

# Raw columns that are identifiers, time or already ratios: they are not standardised.
NOT_Z_LISTED = [
    "transaction_hash", "from_address", "to_address", "block_timestamp", "transaction_type",
    "rn", "add_feat_hash", "contract_block_per_tx", "sender_block_per_tx",
]

# The 28 standardised ("z-listed") feature columns, in export order.
Z_LISTED = [c for c in RAW_FEATURE_COLUMNS if c not in NOT_Z_LISTED]

# The same columns as result tables list them: those of the raw feed last.
_FEED_VALUES = ["gas", "gas_price", "receipt_cumulative_gas_used", "receipt_gas_used", "value", "nonce"]
Z_LISTED_FEED_LAST = [c for c in Z_LISTED if c not in _FEED_VALUES] + _FEED_VALUES

# The 13 ratio features: name -> (numerator, denominator column, constant added to the denominator).
RATIO_DEFINITIONS = {
    "involved_trace_ratio": ("trace_involved_amt", "trace_amt", 0),
    "contract_active_day_ratio": ("contract_main_active_days", "contract_lifetime_days", 1),
    "tx_count_per_distinct_caller": ("contract_tx_count", "distinct_sender_in_contract", 0),
    "contract_block_ratio": ("contract_block_involved", "contract_lifetime_block", 1),
    "sender_active_day_ratio": ("sender_main_active_days", "sender_lifetime_days", 1),
    "sender_tx_count_per_contract": ("sender_tx_count", "distinct_contract_sender_called", 0),
    "sender_block_ratio": ("sender_block_involved", "sender_lifetime_block", 1),
    "tx_sender_call_contract": ("sender_tx_count_call_contract", "sender_tx_count", 0),
    "sender_call_contract_tx_ratio": ("sender_tx_count_call_contract", "contract_tx_count", 0),
    "sender_tx_count_call_contract_per_days": ("sender_tx_count_call_contract", "sender_days_call_contract", 0),
    "sender_call_contract_day_ratio": ("sender_days_call_contract", "contract_main_active_days", 0),
    "sender_block_per_tx": ("sender_block_involved", "sender_tx_count", 0),
    "contract_block_per_tx": ("contract_block_involved", "contract_tx_count", 0),
}
RATIO_NAMES = list(RATIO_DEFINITIONS)
# Ratio names that are not also raw export columns.
NEW_RATIO_NAMES = [r for r in RATIO_NAMES if r not in RAW_FEATURE_COLUMNS]

HASH_PATTERN = "^0x[0-9a-f]{64}$"
ADDRESS_PATTERN = "^0x[0-9a-f]{40}$"
TRACE_ADDRESS_PATTERN = "^[0-9]+(,[0-9]+)*$"


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null (ANSI division would raise)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_column(name: str, source=F.col) -> Column:
    num, den, plus = RATIO_DEFINITIONS[name]
    d = source(den) + F.lit(plus) if plus else source(den)
    return safe_ratio(source(num), d).alias(name)


def ratio_columns(source=F.col) -> list[Column]:
    """The 13 ratio features over columns given by ``source(name)``."""
    return [ratio_column(r, source) for r in RATIO_NAMES]


def trace_path_items(trace_address: Column) -> Column:
    return F.split(trace_address, ",")


def trace_breadth(trace_address: Column) -> Column:
    """Largest integer item of a comma-packed call path; non-integer items are ignored."""
    return F.array_max(F.transform(trace_path_items(trace_address), lambda x: x.try_cast("bigint")))


def trace_depth(trace_address: Column) -> Column:
    """Number of items of a call path; null for the root call."""
    return F.when(trace_address.isNotNull(), F.size(trace_path_items(trace_address)))


def utc_text_timestamp(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.ffffff] UTC' as a UTC timestamp; null when it does not parse.

    Needs the session time zone UTC (see ``session.ensure_session_defaults``).
    """
    body = F.regexp_replace(F.trim(text), r"\s*UTC\z", "")
    well_formed = F.trim(text).endswith("UTC") & body.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
    return F.when(well_formed, body.try_cast("timestamp"))


def utc_timestamp_text(ts: Column) -> Column:
    """Timestamp as export text, 'YYYY-MM-DD HH:MM:SS.ffffff UTC'."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" UTC"))


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def victim_from_file_name(name: Column, prefixes: tuple[str, ...] = ("realtime_", "after_attack_", "test_")) -> Column:
    """File name without '.csv' and without one leading prefix."""
    stem = F.regexp_replace(name, r"\.csv$", "")
    return F.regexp_replace(stem, f"^({'|'.join(prefixes)})", "")


def packed(column: str) -> Column:
    """Addresses and hashes as their 20 or 32 bytes, half as long as their text. Any other text is kept as it
    is behind 33 zero bytes, so that different texts stay different."""
    text = F.col(column)
    regular = text.rlike(r"^0x([0-9a-f]{40}|[0-9a-f]{64})\z")
    return F.when(regular, F.unhex(F.substring(text, 3, 64))).otherwise(F.concat(F.lit(bytes(33)), text.cast("binary"))).alias(column)


def unpacked(column: str) -> Column:
    """The text that ``packed`` made bytes of."""
    own = F.col(column)
    return F.when(F.length(own) <= 32, F.concat(F.lit("0x"), F.lower(F.hex(own)))).otherwise(F.substring(own, 34, 1 << 30).cast("string")).alias(column)
