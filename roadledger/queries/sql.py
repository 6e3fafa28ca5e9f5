"""DuckDB SQL fragments shared across query definitions."""

from __future__ import annotations

from collections.abc import Iterable
from html.entities import name2codepoint

from roadledger.schema import ARCHIVE_COLUMNS, CONFLICT_STATUS, KEY, TEXT_COLUMNS

COLUMNS = ", ".join(ARCHIVE_COLUMNS)
TEXTS = ", ".join(TEXT_COLUMNS)
KEYS = ", ".join(KEY)
NOW = "TIMESTAMP '2024-03-01 12:00:00'"
IS_CONFLICT = f"(estado IS NOT DISTINCT FROM '{CONFLICT_STATUS}')"
MENTIONS_CONFLICT = "contains(estado, 'conflictos')"
IS_IMPASSABLE = "contains(estado, 'no transitable')"
CLASS = f"CASE WHEN {IS_CONFLICT} THEN 'conflicto' ELSE 'no_conflicto' END"
IN_AREA = "(latitud BETWEEN -23 AND -9 AND longitud BETWEEN -70 AND -57)"
END_OR_NEVER = "coalesce(fecha_fin, TIMESTAMP 'infinity')"

_WHITESPACE_PATTERN = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def null_safe_key_match(left_alias: str, right_alias: str) -> str:
    """Build a null-safe join condition on the incident key."""
    return expand_template(
        f"{left_alias}.@ IS NOT DISTINCT FROM {right_alias}.@", KEY, " AND "
    )


def trim_whitespace(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalized(expr: str) -> str:
    """Lowercase and trim a string."""
    return trim_whitespace(f"lower({expr})")


def joined(first: str, second: str) -> str:
    """Concatenate two labels with a dash and normalize the result."""
    return normalized(
        f"coalesce({first}, 'None') || ' - ' || coalesce({second}, 'None')"
    )


def time_of(expr: str) -> str:
    """Parse a string as a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    trimmed = trim_whitespace(expr)
    return f"if(regexp_full_match({trimmed}, '{pattern}') AND {trimmed} >= '0001', try_cast({trimmed} AS TIMESTAMP), NULL)"


def parse_number(expr: str) -> str:
    """Parse a string as a finite double, or null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"try_cast({trim_whitespace(expr)} AS DOUBLE)"
    return f"if(regexp_full_match({trim_whitespace(expr)}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def parse_coordinate(expr: str) -> str:
    """Parse a string as a coordinate rounded to five decimal places."""
    return f"round_even({parse_number(expr)} * 100000, 0) / 100000"


def junk_time(expr: str) -> str:
    """Build a predicate matching non-blank strings that cannot be parsed as timestamps."""
    return f"(coalesce({trim_whitespace(expr)}, '') <> '' AND {time_of(expr)} IS NULL)"


def is_invalid_number(expr: str) -> str:
    """Build a predicate matching unparseable numbers, excluding missing values (null, blank or NaN)."""
    return f"(coalesce({normalized(expr)}, '') NOT IN ('', 'nan', '+nan', '-nan') AND {parse_number(expr)} IS NULL)"


def decoded(expr: str) -> str:
    """Decode the HTML 4 entities in a string."""
    codepoints = ", ".join(
        f"'&{name};': {codepoint}" for name, codepoint in name2codepoint.items()
    )
    return rf"""if({expr} = '', '', array_to_string(list_transform(
        regexp_extract_all({expr}, '&#?\w+;|[^&]+|&'),
        lambda piece: coalesce(
            chr(MAP {{{codepoints}}}[piece]),
            chr(try_cast(replace(regexp_extract(piece, '^&#(\w+);$', 1), 'x', '0x') AS INTEGER)),
            piece)), ''))"""


def seconds_between(start: str, end: str) -> str:
    """Compute the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def whole_seconds_between(start: str, end: str) -> str:
    """Compute the difference between two timestamps in seconds, rounded down."""
    return f"floor({seconds_between(start, end)})::BIGINT"


def count_where(condition: str) -> str:
    """Count the rows matching ``condition`` as a non-null bigint."""
    return f"count(*) FILTER (WHERE {condition})"


def is_active_at(timestamp: str, inclusive: bool = False) -> str:
    """Build a predicate matching incidents that are active at ``timestamp``."""
    operator = "<=" if inclusive else "<"
    return f"(fecha_reporte {operator} {timestamp} AND {timestamp} {operator} {END_OR_NEVER})"


def noon_ticks(table_name: str, now: str = NOW) -> str:
    """Build a subquery with a daily ``tick`` at noon, from the earliest start date to ``now`` (exclusive)."""
    return f"""(SELECT tick FROM (
        SELECT unnest(generate_series(min(fecha_reporte)::DATE + INTERVAL 12 HOUR, {now}, INTERVAL 1 DAY)) AS tick
        FROM {table_name}) WHERE tick < {now})"""


def six_hour_ticks(table_name: str, now: str = NOW) -> str:
    """Build a subquery with a ``tick`` every six hours, from the earliest start date to ``now`` (inclusive)."""
    return f"""(SELECT unnest(generate_series(min(fecha_reporte)::DATE::TIMESTAMP, {now}, INTERVAL 6 HOUR)) AS tick
        FROM {table_name})"""


def daily_series(archive_sql: str, now: str = NOW) -> str:
    """Build a query counting the incidents in ``archive_sql`` that are active at noon each day, by class."""
    return f"""
    WITH counted AS MATERIALIZED ({archive_sql})
    SELECT tick::DATE AS fecha,
           count(fecha_reporte) FILTER (WHERE {IS_CONFLICT}) AS conflicto,
           count(fecha_reporte) FILTER (WHERE NOT {IS_CONFLICT}) AS no_conflicto
    FROM {noon_ticks("counted", now)} LEFT JOIN counted ON {is_active_at("tick")}
    GROUP BY tick"""


def open_sets(conflicts_sql: str, now: str = NOW) -> str:
    """Build a query listing the ``ids`` in ``conflicts_sql`` that are open at each six-hour ``tick``."""
    return f"""
    WITH listed AS MATERIALIZED ({conflicts_sql})
    SELECT tick, coalesce(list(id ORDER BY id) FILTER (WHERE id IS NOT NULL), []) AS ids
    FROM {six_hour_ticks("listed", now)} LEFT JOIN listed ON {is_active_at("tick", inclusive=True)}
    GROUP BY tick"""


def apply_polls(archive_sql: str, sightings_sql: str, order: str) -> str:
    """Build a query applying all non-empty polls to an archive with ``row_id``, adding each row's ``action``."""
    return f"""
    WITH stored AS MATERIALIZED ({archive_sql}),
    shown AS MATERIALIZED ({sightings_sql}),
    poll_times AS (SELECT DISTINCT fecha_consulta AS poll_ts FROM shown),
    known AS (
        SELECT row_id, {COLUMNS}, TIMESTAMP '-infinity' AS added_at FROM stored
        UNION ALL
        SELECT NULL, {COLUMNS}, fecha_consulta FROM shown s
        WHERE NOT EXISTS (FROM stored a WHERE {null_safe_key_match("a", "s")})
        QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY fecha_consulta, {order}) = 1),
    presence AS (SELECT {KEYS}, list(DISTINCT fecha_consulta) AS polls FROM shown GROUP BY ALL),
    missed AS (
        SELECT k.*, if(k.fecha_fin IS NULL, list_min(list_filter(
            (SELECT list(poll_ts) FROM poll_times),
            lambda poll: poll > k.added_at AND NOT list_contains(coalesce(p.polls, []), poll))), NULL) AS missed_at
        FROM known k LEFT JOIN presence p ON {null_safe_key_match("k", "p")})
    SELECT row_id,
           CASE WHEN isfinite(added_at) THEN 'inserted' WHEN missed_at IS NOT NULL THEN 'closed' END AS action,
           * EXCLUDE (row_id, added_at, missed_at) REPLACE (coalesce(fecha_fin, missed_at) AS fecha_fin)
    FROM missed"""
