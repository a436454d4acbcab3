"""Reference SQL (DuckDB dialect) for the preprocessing jobs that return flat columns."""

from chainsleuth.functions.columns import RATIO_DEFINITIONS, RAW_FEATURE_COLUMNS, Z_LISTED

_FILE = "regexp_extract(source_file, '[^/]+$')"
_VICTIM = f"regexp_replace(regexp_replace({_FILE}, '\\.csv$', ''), '^(realtime_|after_attack_|test_)', '')"
_SET = "string_split(source_file, '/')[-2]"
_BATCH = "string_split(source_file, '/')[1]"
_TS_BODY = "regexp_replace(trim(block_timestamp), '\\s*UTC$', '')"
_TS = (
    f"CASE WHEN regexp_matches({_TS_BODY}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$') "
    f"THEN TRY_CAST({_TS_BODY} AS TIMESTAMP) END"
)
_INTS = {"rn", "contract_interact", "contract_lifetime_days", "sender_lifetime_days", "depth"}


def _typed(c: str) -> str:
    if c == "block_timestamp":
        return f"{_TS} AS block_timestamp"
    if c in _INTS:
        return f"CAST({c} AS INTEGER) AS {c}"
    return c


LOAD_FEATURE_EXPORTS_SQL = (
    f"SELECT source_file, {_SET} AS file_set, {_VICTIM} AS victim_name, "
    + ", ".join(_typed(c) for c in RAW_FEATURE_COLUMNS)
    + " FROM feature_exports"
)

SOURCE_NAME_NORMALISE_SQL = (
    f"SELECT source_file, {_BATCH} AS batch, {_SET} AS file_set, {_VICTIM} AS victim_name "
    "FROM (SELECT DISTINCT source_file FROM feature_exports)"
)

SOURCE_FILTER_SQL = (
    f"SELECT * FROM feature_exports WHERE {_SET} IN ('test_attack', 'test_after_attack') "
    f"AND contains({_FILE}, 'a')"
)

CLEAN_SUSPECT_LIST_SQL = (
    "SELECT trim(sus_tx) AS sus_tx, count(*) AS n_listed FROM suspect_list "
    "WHERE sus_tx IS NOT NULL AND trim(sus_tx) <> '' GROUP BY trim(sus_tx)"
)

_LABELS = "(SELECT DISTINCT sus_tx FROM suspect_list WHERE sus_tx IS NOT NULL)"

LABEL_MEMBERSHIP_SQL = (
    "SELECT f.source_file, f.transaction_hash, CAST(l.sus_tx IS NOT NULL AS INTEGER) AS is_sus "
    f"FROM feature_exports f LEFT JOIN {_LABELS} l ON l.sus_tx = f.transaction_hash"
)

CLASS_BALANCE_SQL = f"SELECT source_file, is_sus, count(*) AS n FROM ({LABEL_MEMBERSHIP_SQL}) GROUP BY ALL"

NULL_PROFILE_SQL = (
    "SELECT source_file, col AS \"column\", nulls, rows FROM ("
    + " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows "
        f"FROM feature_exports GROUP BY source_file"
        for c in RAW_FEATURE_COLUMNS
    )
    + ") WHERE nulls > 0"
)

_IMPUTED = (
    "SELECT * REPLACE (coalesce(max_breadth + 1, 0) AS max_breadth, coalesce(depth, 0) AS depth) FROM feature_exports"
)

IMPUTE_TREE_SHAPE_SQL = f"SELECT source_file, transaction_hash, max_breadth, depth FROM ({_IMPUTED})"

ZSCORE_STATS_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS feature, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({c} AS DOUBLE)) AS std_pop FROM ({_IMPUTED}) GROUP BY source_file"
    for c in Z_LISTED
)

_STATS_WIDE = (
    "SELECT source_file, "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in Z_LISTED)
    + f" FROM ({_IMPUTED}) GROUP BY source_file"
)

ZSCORE_PER_FILE_SQL = (
    "SELECT r.source_file, r.transaction_hash, "
    + ", ".join(
        f"coalesce(CASE WHEN s.s_{c} <> 0 THEN (CAST(r.{c} AS DOUBLE) - s.m_{c}) / s.s_{c} END, 0.0) AS z_{c}"
        for c in Z_LISTED
    )
    + f" FROM ({_IMPUTED}) r JOIN ({_STATS_WIDE}) s USING (source_file)"
)


def _ratio_sql(name: str) -> str:
    num, den, plus = RATIO_DEFINITIONS[name]
    d = f"({den} + {plus})" if plus else den
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0) AS {name}"


RATIO_FEATURES_SQL = (
    "SELECT source_file, transaction_hash, "
    + ", ".join(_ratio_sql(r) for r in RATIO_DEFINITIONS)
    + " FROM feature_exports"
)

_ATTACKED = _VICTIM.replace("|test_", "")
_ATTACK_KEY = f"{_BATCH} AS b, {_ATTACKED} AS v"

ANTI_JOIN_ATTACKS_SQL = (
    f"WITH a AS (SELECT DISTINCT {_ATTACK_KEY}, transaction_hash FROM feature_exports WHERE {_SET} = 'test_attack') "
    f"SELECT f.* FROM feature_exports f WHERE {_SET.replace('source_file', 'f.source_file')} = 'test_after_attack' "
    f"AND NOT EXISTS (SELECT 1 FROM a WHERE a.b = {_BATCH.replace('source_file', 'f.source_file')} "
    f"AND a.v = {_ATTACKED.replace('source_file', 'f.source_file')} AND a.transaction_hash = f.transaction_hash)"
)

SCORED_FEATURE_LOOKUP_SQL = (
    "SELECT s.*, f.trace_amt, f.depth, f.sender_tx_count FROM scored_txs s "
    "LEFT JOIN feature_exports f ON f.source_file = s.source_file AND f.transaction_hash = s.transaction_hash"
)
