"""DuckDB SQL fragments for the reference SQL that checks the Spark plans.

Each job that can state its result in SQL keeps that SQL as a constant next
to its code.  The constants are composed from these fragments so the same
cleaning rule reads the same way in every statement.  Tables are referred to
by their landed names, registered as views over the same Parquet files.
"""

from __future__ import annotations

# Unicode white space for RE2: separators plus ASCII control blanks and NEL.
WS = r"[\pZ\t\n\x0B\f\r\x{85}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def fold(x: str) -> str:
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def number(x: str) -> str:
    """Plain or exponent decimal text to DOUBLE, else NULL."""
    t = clean(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


def integer(x: str) -> str:
    """Integer or plain decimal text to BIGINT, truncated toward zero."""
    t = clean(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') "
        f"THEN try_cast(trunc(try_cast({t} AS DECIMAL(38,10))) AS BIGINT) END)"
    )


def _iso(y: str, m: str, d: str, time: str = "'00:00:00'") -> str:
    return (
        f"try_cast(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') "
        f"|| ' ' || {time} AS TIMESTAMP)"
    )


def timestamp(x: str, with_t: bool = True) -> str:
    """First of ISO date, ISO date-time (space, optionally 'T'), M/d/yyyy, d/M/yyyy."""
    t = clean(x)
    iso = "([0-9]{4})-([0-9]{2})-([0-9]{2})"
    tm = "([0-9]{2}):([0-9]{2}):([0-9]{2})"
    sl = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, '^{p}$', {i})"

    def with_time(p: str) -> str:
        ok = f"(CAST({g(p, 4)} AS INT) < 24 AND CAST({g(p, 5)} AS INT) < 60 AND CAST({g(p, 6)} AS INT) < 60)"
        clock = f"{g(p, 4)} || ':' || {g(p, 5)} || ':' || {g(p, 6)}"
        return f"CASE WHEN regexp_full_match({t}, '{p}') AND {ok} THEN {_iso(g(p, 1), g(p, 2), g(p, 3), clock)} END"

    parts = [f"CASE WHEN regexp_full_match({t}, '{iso}') THEN {_iso(g(iso, 1), g(iso, 2), g(iso, 3))} END"]
    parts.append(with_time(f"{iso} {tm}"))
    if with_t:
        parts.append(with_time(f"{iso}T{tm}"))
    parts.append(f"CASE WHEN regexp_full_match({t}, '{sl}') THEN {_iso(g(sl, 3), g(sl, 1), g(sl, 2))} END")
    parts.append(f"CASE WHEN regexp_full_match({t}, '{sl}') THEN {_iso(g(sl, 3), g(sl, 2), g(sl, 1))} END")
    return "coalesce(" + ", ".join(parts) + ")"


def date(x: str, with_t: bool = False) -> str:
    return f"CAST({timestamp(x, with_t)} AS DATE)"


def tokens_list(x: str) -> str:
    """Upper-case alphanumeric runs of x in order; NULL gives an empty list."""
    return f"coalesce(list_filter(regexp_split_to_array(upper({x}), '[^A-Z0-9]+'), lambda t: t <> ''), [])"


def current(table: str, key: str, order: tuple[str, ...]) -> str:
    """Subquery: the last row per non-null key by ``order``."""
    desc = ", ".join(f"{o} DESC" for o in order)
    return (
        f"(SELECT * FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {desc}) = 1)"
    )


CURRENT_PROJECTS = current("project_export", "id", ("batch_no", "row_no"))
CURRENT_GRANTS = current("grant_dump", "project_number", ("dump_file", "row_no"))
