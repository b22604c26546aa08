"""Reference SQL of the export reports, for DuckDB over the raw tables.

Each constant states in plain SQL what one report returns, independently of the
Spark code, so tests can run both on the same tables and compare. Money is summed as
DECIMAL(18,2) and hit rates rounded half up on exact integer cents, which is what the
Spark code's double arithmetic rounds to for two-decimal money values.
"""

from __future__ import annotations

from winscore.operators.clean import CLEAN_COLUMNS
from winscore.schema import (
    CATEGORICAL_FEATURES,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    INT_COLUMNS,
    NUMERIC_FEATURES,
    SEGMENT_KEYS,
    STAGE_DURATIONS,
)


def _trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _int(c: str) -> str:
    t = _trimmed(c)
    whole = (
        rf"TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        rf"COALESCE(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)"
    )
    return (
        rf"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
        rf"AND {whole} BETWEEN -2147483648 AND 2147483647 THEN CAST({whole} AS INTEGER) END"
    )


def _double(c: str) -> str:
    t = _trimmed(c)
    return (
        rf"CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
        rf"WHEN regexp_matches({t}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        rf"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}$') "
        rf"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
    )


def _typed_column(c: str) -> str:
    if c in INT_COLUMNS:
        return f"{_int(c)} AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"{_double(c)} AS {c}"
    if c in DATE_COLUMNS:
        return f"{_date(c)} AS {c}"
    return c


def typed_sql(source: str = "crm_export") -> str:
    """The export in ``source`` (46 text columns) typed as the jobs type it."""
    return "SELECT " + ",\n  ".join(_typed_column(c) for c in EXPORT_COLUMNS) + f"\nFROM {source}"


TYPED_EXPORT_SQL = typed_sql()


def _clean_column(c: str) -> str:
    derived = {
        "customer_type": "CASE WHEN customer_type = '#' THEN 'P' ELSE customer_type END",
        "decision_month": "concat_ws('_', month(repaired_decision), year(repaired_decision))",
        "creation_month": "concat_ws('_', month(creation_date), year(creation_date))",
        "status_month": "concat_ws('_', month(status_date), year(status_date))",
        "status": (
            "CASE WHEN item_status IS NULL THEN NULL "
            "WHEN item_status IN ('Won', 'In Progress') THEN item_status ELSE 'Lost' END"
        ),
    }
    derived.update({d: f"COALESCE({d}, 0)" for d in STAGE_DURATIONS})
    return f"{derived[c]} AS {c}" if c in derived else c


def clean_sql(source: str = "crm_export") -> str:
    """The export in ``source`` typed and cleaned."""
    return (
        "SELECT "
        + ",\n  ".join(_clean_column(c) for c in CLEAN_COLUMNS)
        + "\nFROM (SELECT *, CASE WHEN decision_date IS NULL OR year(decision_date) > 2050 "
        "THEN creation_date + 90 ELSE decision_date END AS repaired_decision\n"
        f"FROM ({typed_sql(source)}))"
    )


CLEAN_EXPORT_SQL = clean_sql()


def with_clean(body: str, *ctes: str) -> str:
    """A query over the cleaned export, available to ``body`` as ``clean``.

    ``ctes`` are further ``name AS (query)`` definitions that may use ``clean``.
    """
    more = "".join(f",\n{c}" for c in ctes)
    return f"WITH clean AS ({CLEAN_EXPORT_SQL}){more}\n{body}"


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18, 2))"


def _half_up_share(a: str, b: str) -> str:
    """round(a / (a + b), 2) half up on exact cents; NULL when a + b is 0."""
    ca, ct = f"CAST(({a}) * 100 AS HUGEINT)", f"CAST(({a} + {b}) * 100 AS HUGEINT)"
    return f"CASE WHEN {ct} = 0 THEN NULL ELSE CAST(floor((200 * {ca} + {ct}) / (2 * {ct})) AS DOUBLE) / 100 END"


def hit_rate_sql(keys: list[str], source: str = "clean") -> str:
    """Value sums per status (empty as 1) and the rounded hit rate per group of ``keys``."""
    k = ", ".join(keys)

    def s(status: str) -> str:
        return f"SUM(CASE WHEN status = '{status}' THEN {_money('expected_value')} END)"

    filled = {
        "o": f"COALESCE({s('In Progress')}, 1)",
        "l": f"COALESCE({s('Lost')}, 1)",
        "w": f"COALESCE({s('Won')}, 1)",
    }
    return (
        f"SELECT {k}, CAST(o AS DOUBLE) AS value_open, CAST(l AS DOUBLE) AS value_lost, "
        f"CAST(w AS DOUBLE) AS value_won, {_half_up_share('w', 'l')} AS hit_rate\n"
        f"FROM (SELECT {k}, {filled['o']} AS o, {filled['l']} AS l, {filled['w']} AS w "
        f"FROM {source} GROUP BY ALL)"
    )


def _bucket(c: str) -> str:
    return (
        f"CAST(CAST(concat('0x', substr(md5(concat('42:', CAST({c} AS VARCHAR))), 1, 8)) AS BIGINT) "
        "% 100 AS INTEGER)"
    )


SEGMENT_HIT_RATE_SQL = with_clean(hit_rate_sql(SEGMENT_KEYS))
CUSTOMER_HIT_RATE_SQL = with_clean(hit_rate_sql(["customer_id"]))
TRADELANE_HIT_RATE_SQL = with_clean(hit_rate_sql(["tradelane", "product"]))
ORG_MONTH_HIT_RATE_SQL = with_clean(hit_rate_sql(["sales_org", "decision_month"]))
SEGMENT_STATS_TRAIN_ONLY_SQL = with_clean(
    hit_rate_sql(
        SEGMENT_KEYS,
        f"(SELECT * FROM clean WHERE status = 'In Progress' OR (status IN ('Won', 'Lost') "
        f"AND {_bucket('opportunity_id')} < 70))",
    )
)

SEGMENT_STATUS_PIVOT_SQL = with_clean(
    f"SELECT {', '.join(SEGMENT_KEYS)},\n"
    "  CAST(SUM(CASE WHEN status = 'In Progress' THEN CAST(expected_value AS DECIMAL(18,2)) END) AS DOUBLE) AS sum_in_progress,\n"
    "  CAST(SUM(CASE WHEN status = 'Lost' THEN CAST(expected_value AS DECIMAL(18,2)) END) AS DOUBLE) AS sum_lost,\n"
    "  CAST(SUM(CASE WHEN status = 'Won' THEN CAST(expected_value AS DECIMAL(18,2)) END) AS DOUBLE) AS sum_won\n"
    "FROM clean GROUP BY ALL"
)

_SEGMENT_JOIN = " AND ".join(f"c.{k} = s.{k}" for k in SEGMENT_KEYS)
_FEATURE_COLUMNS = ", ".join(f"c.{c}" for c in CLEAN_COLUMNS)

PREPARE_FEATURES_SQL = with_clean(
    f"SELECT {_FEATURE_COLUMNS}, s.value_open, s.value_lost, s.value_won, s.hit_rate\n"
    f"FROM clean c LEFT JOIN stats s ON {_SEGMENT_JOIN}",
    f"stats AS ({hit_rate_sql(SEGMENT_KEYS)})",
)

_LABELED_COLUMNS = ", ".join(c for c in CLEAN_COLUMNS if c != "status")
LABELED_CLOSED_ITEMS_SQL = (
    f"SELECT {_LABELED_COLUMNS}, value_open, value_lost, value_won, hit_rate, "
    f"CASE WHEN status = 'Won' THEN 1 ELSE 0 END AS won\n"
    f"FROM ({PREPARE_FEATURES_SQL}) WHERE status IN ('Won', 'Lost')"
)

TRAIN_TEST_SPLIT_SQL = with_clean(
    f"SELECT item_id, opportunity_id, {_bucket('opportunity_id')} AS bucket,\n"
    f"  CASE WHEN {_bucket('opportunity_id')} < 70 THEN 'train' ELSE 'test' END AS split,\n"
    "  CASE WHEN status = 'Won' THEN 1 ELSE 0 END AS won\n"
    "FROM clean WHERE status IN ('Won', 'Lost')"
)

EXPORT_ROW_COUNTS_SQL = with_clean(
    "SELECT CAST(count(*) AS BIGINT) AS raw_rows,\n"
    "  CAST(count(CASE WHEN status IN ('Won', 'Lost') THEN 1 END) AS BIGINT) AS closed_rows,\n"
    f"  CAST(count(CASE WHEN status IN ('Won', 'Lost') AND {_bucket('opportunity_id')} < 70 THEN 1 END) AS BIGINT) AS train_rows,\n"
    f"  CAST(count(CASE WHEN status IN ('Won', 'Lost') AND {_bucket('opportunity_id')} >= 70 THEN 1 END) AS BIGINT) AS test_rows,\n"
    "  CAST(count(CASE WHEN status = 'In Progress' THEN 1 END) AS BIGINT) AS open_rows,\n"
    "  CAST(count(CASE WHEN status IS NULL THEN 1 END) AS BIGINT) AS unassigned_rows\n"
    "FROM clean"
)

PROFILE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM crm_export GROUP BY {c}"
    for c in ("customer_type", "origin_country", "item_status")
)

DECISION_YEAR_COUNTS_SQL = (
    f"SELECT CAST(year({_date('decision_date')}) AS INTEGER) AS decision_year, "
    "CAST(count(*) AS BIGINT) AS rows FROM crm_export GROUP BY 1"
)

CLASS_BALANCE_SQL = with_clean(
    "SELECT CASE WHEN status = 'Won' THEN 1 ELSE 0 END AS won, CAST(count(*) AS BIGINT) AS rows\n"
    "FROM clean WHERE status IN ('Won', 'Lost') GROUP BY 1"
)


def _audit_row(c: str) -> str:
    nan = f"count(CASE WHEN isnan({c}) THEN 1 END)" if c in DOUBLE_COLUMNS else "0"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(CASE WHEN {c} IS NULL THEN 1 END) AS BIGINT) AS null_count, "
        f"CAST({nan} AS BIGINT) AS nan_count FROM typed"
    )


MISSING_VALUE_AUDIT_SQL = f"WITH typed AS ({TYPED_EXPORT_SQL})\n" + "\nUNION ALL\n".join(
    _audit_row(c) for c in EXPORT_COLUMNS
)


def _failure_row(c: str) -> str:
    typed = {**{i: _int(i) for i in INT_COLUMNS}, **{d: _double(d) for d in DOUBLE_COLUMNS}}
    typed.update({d: _date(d) for d in DATE_COLUMNS})
    failed = f"count(CASE WHEN {c} IS NOT NULL AND ({typed[c]}) IS NULL THEN 1 END)" if c in typed else "0"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(CASE WHEN {c} IS NULL THEN 1 END) AS BIGINT) AS null_count, "
        f"CAST(count(CASE WHEN {c} = '#' THEN 1 END) AS BIGINT) AS marker_count, "
        rf"CAST(count(CASE WHEN regexp_replace({c}, '\s', '', 'g') = '' THEN 1 END) AS BIGINT) AS empty_count, "
        f"CAST({failed} AS BIGINT) AS failed_count FROM crm_export"
    )


MARKER_AND_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(_failure_row(c) for c in EXPORT_COLUMNS)

PREVIEW_ROWS_SQL = (
    "SELECT * FROM crm_export ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in EXPORT_COLUMNS)
    + " LIMIT 5"
)

_OTHER_COLUMNS = ", ".join(c for c in EXPORT_COLUMNS if c != "item_id")
REPEATED_EXPORT_ITEMS_SQL = (
    "SELECT item_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions, "
    "CAST(count(DISTINCT item_status) AS BIGINT) AS statuses\n"
    f"FROM (SELECT item_id, {_OTHER_COLUMNS}, count(*) AS copies FROM crm_export GROUP BY ALL)\n"
    "GROUP BY item_id HAVING sum(copies) > 1"
)

OPPORTUNITY_FANOUT_SQL = (
    "SELECT CAST(n AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS opportunities, "
    "CAST(count(*) * n AS BIGINT) AS open_rows, CAST(count(*) * n * n AS BIGINT) AS pair_rows\n"
    "FROM (SELECT opportunity_id, count(*) AS n FROM crm_export "
    "WHERE item_status = 'In Progress' GROUP BY 1) GROUP BY n"
)

_SEGMENT_TEXT = " || '|' || ".join(f"COALESCE({k}, '')" for k in SEGMENT_KEYS)
KEY_SKEW_REPORT_SQL = with_clean(
    "SELECT key_kind, key_value, CAST(count(*) AS BIGINT) AS rows, "
    "count(*) / (SELECT count(*) FROM clean) AS share FROM (\n"
    "  SELECT 'customer' AS key_kind, customer_id AS key_value FROM clean\n"
    f"  UNION ALL SELECT 'segment', {_SEGMENT_TEXT} FROM clean)\n"
    "GROUP BY ALL"
)

COUNT_WEIGHTED_HIT_RATE_SQL = with_clean(
    f"SELECT c.{', c.'.join(SEGMENT_KEYS)}, won_items, lost_items, "
    "won_items / (won_items + lost_items) AS win_share, s.hit_rate\n"
    f"FROM (SELECT {', '.join(SEGMENT_KEYS)}, CAST(count(CASE WHEN status = 'Won' THEN 1 END) AS BIGINT) AS won_items, "
    "CAST(count(CASE WHEN status = 'Lost' THEN 1 END) AS BIGINT) AS lost_items FROM clean GROUP BY ALL "
    "HAVING count(CASE WHEN status IN ('Won', 'Lost') THEN 1 END) > 0) c\n"
    "JOIN stats s ON " + " AND ".join(f"c.{k} IS NOT DISTINCT FROM s.{k}" for k in SEGMENT_KEYS),
    f"stats AS ({hit_rate_sql(SEGMENT_KEYS)})",
)


def _value(status: str) -> str:
    return (
        f"CAST(COALESCE(SUM(CASE WHEN status = '{status}' THEN CAST(expected_value AS DECIMAL(18,2)) END), 0) "
        "AS DOUBLE)"
    )


OPPORTUNITY_ROLLUP_SQL = with_clean(
    "SELECT opportunity_id, CAST(count(*) AS BIGINT) AS items,\n"
    "  CAST(count(CASE WHEN status = 'In Progress' THEN 1 END) AS BIGINT) AS open_items,\n"
    "  CAST(count(CASE WHEN status = 'Won' THEN 1 END) AS BIGINT) AS won_items,\n"
    "  CAST(count(CASE WHEN status = 'Lost' THEN 1 END) AS BIGINT) AS lost_items,\n"
    f"  {_value('In Progress')} AS open_value, {_value('Won')} AS won_value, "
    f"{_value('Lost')} AS lost_value,\n"
    "  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers\n"
    "FROM clean GROUP BY opportunity_id"
)

CUSTOMER_ROLLUP_SQL = with_clean(
    "SELECT customer_id, CAST(count(DISTINCT opportunity_id) AS BIGINT) AS opportunities,\n"
    "  CAST(count(*) AS BIGINT) AS items,\n"
    f"  {_value('In Progress')} AS open_value, {_value('Won')} AS won_value, "
    f"{_value('Lost')} AS lost_value\n"
    "FROM clean GROUP BY customer_id"
)

STAGE_DURATION_PROFILE_SQL = with_clean(
    "SELECT product, status, CAST(count(*) AS BIGINT) AS items, "
    + ", ".join(f"avg({d}) AS avg_{d.removeprefix('days_')}" for d in STAGE_DURATIONS)
    + "\nFROM clean GROUP BY ALL"
)

COMPETITOR_OUTCOMES_SQL = with_clean(
    "SELECT competitor, won_items, lost_items, won_value, lost_value,\n"
    "  CASE WHEN won_value + lost_value = 0 THEN NULL ELSE won_value / (won_value + lost_value) END AS hit_rate\n"
    "FROM (SELECT competitor, CAST(count(CASE WHEN status = 'Won' THEN 1 END) AS BIGINT) AS won_items,\n"
    "  CAST(count(CASE WHEN status = 'Lost' THEN 1 END) AS BIGINT) AS lost_items,\n"
    f"  {_value('Won')} AS won_value, {_value('Lost')} AS lost_value\n"
    "  FROM clean WHERE status IN ('Won', 'Lost') GROUP BY competitor)"
)

OPEN_VALUE_BY_MONTH_SQL = with_clean(
    "SELECT sales_org, decision_month, CAST(count(*) AS BIGINT) AS open_items,\n"
    "  CAST(COALESCE(SUM(CAST(expected_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS open_value\n"
    "FROM clean WHERE status = 'In Progress' GROUP BY ALL"
)

# ----------------------------------------------------------------------- change feed

_UPDATE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("item_id", "opportunity_id", "change_type", "item_status", "status_reason",
              "expected_value", "changed_at")
)
DEDUP_ITEM_UPDATES_SQL = (
    "SELECT update_id, item_id, opportunity_id, change_type, item_status, status_reason, "
    "expected_value, changed_at, received_at FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at ASC NULLS LAST, "
    f"{_UPDATE_ORDER}) AS rn\n  FROM crm_item_updates) WHERE rn = 1"
)

_BASE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in EXPORT_COLUMNS)
CURRENT_EXPORT_BASE_SQL = (
    f"SELECT {', '.join(EXPORT_COLUMNS)} FROM (\n"
    "  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY "
    f"{_date('last_modified_date')} DESC NULLS LAST, item_status DESC NULLS LAST, {_BASE_ORDER}) AS rn\n"
    "  FROM crm_export) WHERE rn = 1"
)


def _last_value(field: str) -> str:
    return (
        f"last_{field} AS (SELECT item_id, {field} AS v FROM (SELECT item_id, {field}, "
        "row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) AS rn "
        f"FROM e WHERE change_type = 'U' AND {field} IS NOT NULL) WHERE rn = 1)"
    )


def _current_items_sql(until: str | None = None) -> str:
    """CTEs ``base``, ``e`` (events of base items), ``last_*`` and ``gone`` (deleted items)."""
    limit = f" AND changed_at <= {until}" if until else ""
    return (
        f"WITH base AS ({CURRENT_EXPORT_BASE_SQL}),\n"
        f"ev AS ({DEDUP_ITEM_UPDATES_SQL}),\n"
        f"e AS (SELECT * FROM ev WHERE item_id IN (SELECT item_id FROM base){limit}),\n"
        + ",\n".join(_last_value(f) for f in ("item_status", "status_reason", "expected_value"))
        + ",\ngone AS (SELECT DISTINCT item_id FROM e WHERE change_type = 'D'),\n"
        "last_event AS (SELECT item_id, changed_at, update_id FROM (SELECT item_id, changed_at, "
        "update_id, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) "
        "AS rn FROM e) WHERE rn = 1)\n"
    )


def _current_column(c: str) -> str:
    if c in ("item_status", "status_reason", "expected_value"):
        return f"COALESCE(last_{c}.v, b.{c}) AS {c}"
    return f"b.{c}"


_CURRENT_JOINS = (
    "FROM base b\n"
    + "".join(
        f"LEFT JOIN last_{f} ON last_{f}.item_id = b.item_id\n"
        for f in ("item_status", "status_reason", "expected_value")
    )
    + "LEFT JOIN last_event ON last_event.item_id = b.item_id\n"
    "WHERE b.item_id NOT IN (SELECT item_id FROM gone)"
)

APPLY_ITEM_UPDATES_SQL = (
    _current_items_sql()
    + "SELECT "
    + ", ".join(_current_column(c) for c in EXPORT_COLUMNS)
    + ", CAST(last_event.changed_at AS TIMESTAMP) AS updated_at\n"
    + _CURRENT_JOINS
)

DELETED_ITEMS_SQL = (
    _current_items_sql()
    + "SELECT item_id, CAST(changed_at AS TIMESTAMP) AS deleted_at, update_id FROM (\n"
    "  SELECT item_id, changed_at, update_id, row_number() OVER (PARTITION BY item_id "
    "ORDER BY changed_at, update_id) AS rn FROM e WHERE change_type = 'D') WHERE rn = 1"
)

_AS_OF = "TIMESTAMP '2021-06-30 00:00:00'"
_COLLAPSED = (
    "CASE WHEN {s} IS NULL THEN NULL WHEN {s} IN ('Won', 'In Progress') THEN {s} ELSE 'Lost' END"
)
ITEM_STATUS_ASOF_SQL = (
    _current_items_sql(_AS_OF)
    + "SELECT b.item_id, "
    + _COLLAPSED.format(s="COALESCE(last_item_status.v, b.item_status)")
    + " AS status, last_event.update_id AS as_of_event\n"
    + _CURRENT_JOINS
)

ORPHAN_UPDATES_SQL = (
    f"SELECT update_id, item_id, change_type, CAST(changed_at AS TIMESTAMP) AS changed_at "
    f"FROM ({DEDUP_ITEM_UPDATES_SQL}) WHERE item_id NOT IN (SELECT item_id FROM crm_export)"
)

LATE_UPDATE_REPORT_SQL = (
    "SELECT CAST(changed_at AS DATE) AS change_day, CAST(count(*) AS BIGINT) AS events,\n"
    "  CAST(count(CASE WHEN delay > 3600 THEN 1 END) AS BIGINT) AS late_events, CAST(max(delay) AS BIGINT) AS max_delay_seconds\n"
    "FROM (SELECT changed_at, CAST(floor(date_diff('microsecond', changed_at, received_at) / 1000000) "
    f"AS BIGINT) AS delay FROM ({DEDUP_ITEM_UPDATES_SQL})) GROUP BY 1"
)

ITEM_STATUS_HISTORY_SQL = (
    "SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS seq, update_id, "
    "CAST(changed_at AS TIMESTAMP) AS changed_at, status, lag(status) OVER w AS previous_status\n"
    f"FROM (SELECT item_id, update_id, changed_at, {_COLLAPSED.format(s='item_status')} AS status\n"
    f"  FROM ({DEDUP_ITEM_UPDATES_SQL}) WHERE change_type = 'U' AND item_status IS NOT NULL)\n"
    "WINDOW w AS (PARTITION BY item_id ORDER BY changed_at, update_id)"
)

STATUS_TRANSITION_COUNTS_SQL = (
    "SELECT previous_status, status, CAST(count(*) AS BIGINT) AS transitions, "
    "CAST(count(DISTINCT item_id) AS BIGINT) AS items\n"
    f"FROM ({ITEM_STATUS_HISTORY_SQL}) WHERE seq > 1 GROUP BY ALL"
)

STREAM_STATUS_COUNTS_DAILY_SQL = (
    "SELECT CAST(changed_at AS DATE) AS change_day, "
    f"{_COLLAPSED.format(s='item_status')} AS status, CAST(count(*) AS BIGINT) AS events\n"
    f"FROM ({DEDUP_ITEM_UPDATES_SQL})\n"
    "WHERE change_type = 'U' AND item_status IS NOT NULL AND received_at <= changed_at + INTERVAL 3 DAY\n"
    "GROUP BY ALL"
)

STREAM_SEGMENT_HIT_RATE_SQL = (
    f"WITH current_items AS ({APPLY_ITEM_UPDATES_SQL}),\n"
    f"clean AS ({clean_sql('current_items')})\n"
    f"{hit_rate_sql(SEGMENT_KEYS)}"
)

# ------------------------------------------------------------------------- encoding

_CATEGORY_PAIRS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, position, CAST({c} AS VARCHAR) AS value FROM train, "
    f"(SELECT {i} AS position)"
    for i, c in enumerate(CATEGORICAL_FEATURES)
)
CATEGORY_VOCABULARY_SQL = with_clean(
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS value_index, rows\n"
    "FROM (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (\n  "
    + _CATEGORY_PAIRS
    + "\n) WHERE value IS NOT NULL AND value <> '' GROUP BY column_name, value)",
    f"train AS (SELECT * FROM clean WHERE status IN ('Won', 'Lost') AND {_bucket('opportunity_id')} < 70)",
)

CAPPED_CATEGORY_VOCABULARY_SQL = f"SELECT * FROM ({CATEGORY_VOCABULARY_SQL}) WHERE value_index < 100"

_POSITIONS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position" for i, c in enumerate(CATEGORICAL_FEATURES)
)
_NUMERIC_POSITIONS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position" for i, c in enumerate(NUMERIC_FEATURES)
)
FEATURE_SLOTS_SQL = (
    f"WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),\n"
    f"positions AS ({_POSITIONS}),\n"
    "sizes AS (SELECT p.column_name, p.position, COALESCE(count(v.value), 0) AS size FROM positions p "
    "LEFT JOIN vocab v ON v.column_name = p.column_name GROUP BY ALL),\n"
    "offsets AS (SELECT column_name, COALESCE(sum(size) OVER (ORDER BY position ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset FROM sizes),\n"
    "width AS (SELECT sum(size) AS w FROM sizes)\n"
    "SELECT CAST(o.offset + v.value_index AS INTEGER) AS slot, v.column_name || '=' || v.value AS feature, "
    "'binary' AS kind, v.column_name AS source_column FROM vocab v JOIN offsets o USING (column_name)\n"
    "UNION ALL\n"
    "SELECT CAST((SELECT w FROM width) + position AS INTEGER), column_name, 'numeric', column_name "
    f"FROM ({_NUMERIC_POSITIONS})"
)

ALL = {
    "typed_export": TYPED_EXPORT_SQL,
    "clean_export": CLEAN_EXPORT_SQL,
    "segment_hit_rate": SEGMENT_HIT_RATE_SQL,
    "prepare_features": PREPARE_FEATURES_SQL,
    "labeled_closed_items": LABELED_CLOSED_ITEMS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "segment_status_pivot": SEGMENT_STATUS_PIVOT_SQL,
    "segment_stats_train_only": SEGMENT_STATS_TRAIN_ONLY_SQL,
    "customer_hit_rate": CUSTOMER_HIT_RATE_SQL,
    "tradelane_hit_rate": TRADELANE_HIT_RATE_SQL,
    "org_month_hit_rate": ORG_MONTH_HIT_RATE_SQL,
    "count_weighted_hit_rate": COUNT_WEIGHTED_HIT_RATE_SQL,
    "export_row_counts": EXPORT_ROW_COUNTS_SQL,
    "profile_value_counts": PROFILE_VALUE_COUNTS_SQL,
    "decision_year_counts": DECISION_YEAR_COUNTS_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "missing_value_audit": MISSING_VALUE_AUDIT_SQL,
    "marker_and_parse_failures": MARKER_AND_PARSE_FAILURES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "repeated_export_items": REPEATED_EXPORT_ITEMS_SQL,
    "opportunity_fanout": OPPORTUNITY_FANOUT_SQL,
    "key_skew_report": KEY_SKEW_REPORT_SQL,
    "opportunity_rollup": OPPORTUNITY_ROLLUP_SQL,
    "customer_rollup": CUSTOMER_ROLLUP_SQL,
    "stage_duration_profile": STAGE_DURATION_PROFILE_SQL,
    "competitor_outcomes": COMPETITOR_OUTCOMES_SQL,
    "open_value_by_month": OPEN_VALUE_BY_MONTH_SQL,
    "dedup_item_updates": DEDUP_ITEM_UPDATES_SQL,
    "apply_item_updates": APPLY_ITEM_UPDATES_SQL,
    "deleted_items": DELETED_ITEMS_SQL,
    "item_status_asof": ITEM_STATUS_ASOF_SQL,
    "orphan_updates": ORPHAN_UPDATES_SQL,
    "late_update_report": LATE_UPDATE_REPORT_SQL,
    "item_status_history": ITEM_STATUS_HISTORY_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "stream_status_counts_daily": STREAM_STATUS_COUNTS_DAILY_SQL,
    "stream_segment_hit_rate": STREAM_SEGMENT_HIT_RATE_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "capped_category_vocabulary": CAPPED_CATEGORY_VOCABULARY_SQL,
    "feature_slots": FEATURE_SLOTS_SQL,
}
