"""Building blocks of the check SQL that states what each report returns.

The check SQL runs on DuckDB over the stored tables registered as views
under their own names.  It is written the plain way, one window over each
whole group and one join per request, and serves as an independent
statement of every report's result in the tests.
"""

from __future__ import annotations

from hourglass.plans.params import AUDIT_END, AUDIT_START
from hourglass.sources.exports import TYPED_ENTRIES_SQL


# Effective inclusive range of every stored audit request.
RESOLVED_REQUESTS_SQL = (
    "SELECT request_id, account_id, s AS start_date, e AS end_date, s > e AS is_empty FROM ("
    "SELECT request_id, account_id, greatest(coalesce(range_start, "
    "CAST(CAST(requested_at AS DATE) - INTERVAL 1 YEAR AS DATE)), "
    "CAST(CAST(requested_at AS DATE) - INTERVAL 5 YEAR AS DATE)) AS s, "
    "least(coalesce(range_end, CAST(requested_at AS DATE)), CAST(requested_at AS DATE) + 1) AS e "
    "FROM audit_requests)")


def with_entries(body: str, start=AUDIT_START, end=AUDIT_END, with_account: bool = False,
                 per_request: bool = False) -> str:
    """Prefix ``body`` with the ``entries`` and in-range ``ranged`` CTEs.

    With ``per_request``, ``ranged`` holds every entry once per audit request
    whose account and effective range it falls in, with the ``request_id``.
    """
    entries = TYPED_ENTRIES_SQL
    if with_account or per_request:
        entries = (f"SELECT e.*, f.account_id FROM ({TYPED_ENTRIES_SQL}) e "
                   "JOIN export_files f ON e.export_id = f.export_id")
    if per_request:
        ranged = (f"SELECT r.request_id, e.* FROM entries e JOIN ({RESOLVED_REQUESTS_SQL}) r "
                  "ON e.account_id = r.account_id AND e.start_date BETWEEN r.start_date AND r.end_date "
                  "WHERE NOT r.is_empty")
    else:
        ranged = f"SELECT * FROM entries WHERE start_date BETWEEN DATE '{start}' AND DATE '{end}'"
    return f"WITH entries AS ({entries}), ranged AS ({ranged}), " + body


def wrap_sql(c: str, width: int) -> str:
    """Greedy wrapping of a name at ``width`` characters, as DuckDB SQL."""
    squeezed = f"trim(regexp_replace({c}, '\\s+', ' ', 'g'))"
    packed = f"regexp_replace({squeezed}, '(.{{1,{width}}}|\\S+)(?: |$)', '\\1' || chr(10), 'g')"
    return f"regexp_replace({packed}, '\\n$', '')"


def phase_sql(c: str = "tags") -> str:
    """Phase of a trimmed tag, or null, as DuckDB SQL."""
    return (f"CASE WHEN {c} IN ('Grant preparation', 'Project planning', 'Protocol development') "
            f"THEN 'Project planning' WHEN {c} IN ('Analysis', 'Manuscript preparation', 'Revisions', "
            f"'Re-analysis') THEN {c} END")


def rounded_text_sql(x: str) -> str:
    """A number rounded half to even, written as an integer, ``NA`` if null."""
    return f"coalesce(CAST(CAST(round_even({x}, 0) AS BIGINT) AS VARCHAR), 'NA')"
