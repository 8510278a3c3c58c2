"""Reference SQL (DuckDB dialect) for the typing rules and typed sources.

Used by the tests to state what a job must return, independently of the Spark
implementation: raw tables are registered as views under their own names, and
``with_typed`` prefixes a query with common table expressions that type them
(``game_user_t``, ``user_play_session_t``, ...).  Timestamps are rebuilt as
canonical text and read with ``TRY_CAST``, so impossible dates are NULL.
"""

from __future__ import annotations

from starkit.functions.rules import MOBILE_APP_KEYWORDS, ONLINE_KEYWORDS, PERIOD_KEYWORDS
from starkit.functions.temporal import MAX_YEAR, MIN_YEAR, MONTH_ABBREVIATIONS
from starkit.functions.text import NA_TOKENS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"


def na(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_NA_LIST}) THEN NULL ELSE {x} END)"


def clean(x: str) -> str:
    return f"regexp_replace({na(x)}, '^\\s+|\\s+$', '', 'g')"


def whole(x: str) -> str:
    d = f"TRY_CAST({clean(f'CAST({x} AS VARCHAR)')} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def money(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({na(x)}, '[^0-9.\\-]', '', 'g'), '') AS DECIMAL(18,4))"


def _num(g: str, default: str = "0") -> str:
    return f"CAST(coalesce(NULLIF({g}, ''), '{default}') AS INTEGER)"


def _canon(y: str, mo: str, d: str, h: str = "''", mi: str = "''", s: str = "''", f: str = "''") -> str:
    valid = (f"{_num(y)} BETWEEN {MIN_YEAR} AND {MAX_YEAR} AND {_num(h)} < 24 AND {_num(mi)} < 60 "
             f"AND {_num(s)} < 60 AND {_num(mo)} BETWEEN 1 AND 12")
    text = (f"printf('%04d-%02d-%02d %02d:%02d:%02d.%s', {_num(y)}, {_num(mo)}, {_num(d)}, {_num(h)}, "
            f"{_num(mi)}, {_num(s)}, rpad(substr(coalesce({f}, ''), 1, 6), 6, '0'))")
    return f"(CASE WHEN {valid} THEN TRY_CAST({text} AS TIMESTAMP) END)"


_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?$"
_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{1,2}))?$"
_NAMED = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
_EXPIRY = r"^(\d{1,2})/(\d{2}|\d{4})$"


def _g(pattern: str, i: int) -> str:
    return f"regexp_extract(t, '{pattern}', {i})"


def _ts_body() -> str:
    dash = _canon(*[_g(_DASH, i) for i in range(1, 8)])
    slash = _canon(_g(_SLASH, 3), _g(_SLASH, 1), _g(_SLASH, 2), _g(_SLASH, 4), _g(_SLASH, 5))
    month = f"CAST(list_position({_MONTHS}, lower({_g(_NAMED, 2)})) AS VARCHAR)"
    named = _canon(_g(_NAMED, 3), month, _g(_NAMED, 1))
    iso = _canon(*[_g(_ISO, i) for i in range(1, 8)])
    return (f"CASE WHEN regexp_full_match(t, '{_DASH}') THEN {dash} "
            f"WHEN regexp_full_match(t, '{_SLASH}') THEN {slash} "
            f"WHEN regexp_full_match(t, '{_NAMED}') THEN {named} "
            f"WHEN regexp_full_match(t, '{_ISO}') THEN {iso} END")


def ts(x: str) -> str:
    """Date text to TIMESTAMP under the extract's formats."""
    return f"list_transform([{clean(x)}], lambda t: {_ts_body()})[1]"


def expiry(x: str) -> str:
    """Month/year expiry text to the first instant of the month, else ``ts``."""
    year = (f"(CASE WHEN length({_g(_EXPIRY, 2)}) = 4 THEN {_num(_g(_EXPIRY, 2))} "
            f"WHEN {_num(_g(_EXPIRY, 2))} >= 69 THEN 1900 + {_num(_g(_EXPIRY, 2))} "
            f"ELSE 2000 + {_num(_g(_EXPIRY, 2))} END)")
    first = _canon(f"CAST({year} AS VARCHAR)", _g(_EXPIRY, 1), "'1'")
    return (f"list_transform([{clean(x)}], lambda t: CASE WHEN regexp_full_match(t, '{_EXPIRY}') "
            f"THEN {first} ELSE {_ts_body()} END)[1]")


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1000000.0)"


def whole_days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def _contains_any(x: str, words) -> str:
    return "(" + " OR ".join(f"contains(lower({x}), '{w}')" for w in words) + ")"


def channel_group(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {_contains_any(x, MOBILE_APP_KEYWORDS)} "
            f"THEN 'Mobile App' WHEN {_contains_any(x, ONLINE_KEYWORDS)} THEN 'Online' ELSE 'Other' END)")


def one_time(x: str) -> str:
    return f"coalesce(regexp_matches(lower({x}), 'once|single|one[-\\s]?time'), false)"


def billing_type(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {one_time(x)} THEN 'One-time' ELSE 'Subscription' END)"


def periods(x: str) -> str:
    rules = " ".join(f"WHEN {_contains_any(x, words)} THEN {value}" for words, value in PERIOD_KEYWORDS)
    return f"(CASE WHEN {x} IS NULL THEN NULL {rules} WHEN {one_time(x)} THEN 0.0 ELSE 12.0 END)::DOUBLE"


TYPED_SOURCES = {
    "game_user_t": f"""SELECT CAST(user_id AS BIGINT) AS user_id, {na('ip_address')} AS ip_address,
        {na('social_media_handle')} AS social_media_handle, {na('email')} AS email FROM game_user""",
    "user_registration_t": f"""SELECT CAST(user_registration_id AS BIGINT) AS user_registration_id,
        CAST(user_id AS BIGINT) AS user_id, {na('username')} AS username, {na('email')} AS email,
        {na('first_name')} AS first_name, {na('last_name')} AS last_name FROM user_registration""",
    "user_plan_t": f"""SELECT CAST(user_registration_id AS BIGINT) AS user_registration_id,
        CAST(payment_detail_id AS BIGINT) AS payment_detail_id, CAST(plan_id AS BIGINT) AS plan_id,
        {ts('start_date')} AS start_date, {ts('end_date')} AS end_date FROM user_plan""",
    "user_payment_detail_t": f"""SELECT CAST(payment_detail_id AS BIGINT) AS payment_detail_id,
        {na('payment_method_code')} AS payment_method_code, {na('payment_method_value')} AS payment_method_value,
        {expiry('payment_method_expiry')} AS payment_method_expiry FROM user_payment_detail""",
    "user_play_session_t": f"""SELECT CAST(play_session_id AS BIGINT) AS play_session_id,
        CAST(user_id AS BIGINT) AS user_id, {ts('start_datetime')} AS start_datetime,
        {ts('end_datetime')} AS end_datetime, {na('channel_code')} AS channel_code,
        {na('status_code')} AS status_code, {whole('total_score')} AS total_score, extracted_at
        FROM user_play_session""",
    "plan_catalog_t": f"""SELECT CAST(plan_id AS BIGINT) AS plan_id,
        {na('payment_frequency_code')} AS payment_frequency_code, {money('cost_amount')} AS cost_amount
        FROM plan_catalog""",
    "plan_payment_frequency_t": f"""SELECT {na('payment_frequency_code')} AS payment_frequency_code,
        {na('english_description')} AS english_description, {na('french_description')} AS french_description
        FROM plan_payment_frequency""",
    "channel_code_t": f"""SELECT {na('play_session_channel_code')} AS channel_code,
        {na('english_description')} AS english_description, {na('french_description')} AS french_description
        FROM channel_code""",
    "status_code_t": f"""SELECT {na('play_session_status_code')} AS status_code,
        {na('english_description')} AS english_description, {na('french_description')} AS french_description
        FROM status_code""",
    "fact_play_session_t": f"""SELECT play_session_id, user_id, start_datetime, end_datetime, channel_code,
        status_code, total_score, {seconds('start_datetime', 'end_datetime')} AS duration_seconds, extracted_at
        FROM user_play_session_t""",
    "latest_session_t": """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY play_session_id ORDER BY extracted_at DESC) AS rn FROM fact_play_session_t) WHERE rn = 1""",
    "channel_lookup_t": f"""SELECT DISTINCT channel_code, english_description,
        {channel_group('english_description')} AS channel_group FROM (SELECT DISTINCT * FROM channel_code_t)""",
    "plan_lookup_t": f"""SELECT p.plan_id, p.payment_frequency_code, p.cost_amount, f.english_description,
        f.french_description, {billing_type('f.english_description')} AS billing_type,
        {periods('f.english_description')} AS periods_per_year, {one_time('f.english_description')} AS is_one_time
        FROM plan_catalog_t p LEFT JOIN (SELECT DISTINCT * FROM plan_payment_frequency_t) f
        ON p.payment_frequency_code IS NOT DISTINCT FROM f.payment_frequency_code""",
}


def with_typed(body: str) -> str:
    """Prefix ``body`` with the typed-source common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in TYPED_SOURCES.items())
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
