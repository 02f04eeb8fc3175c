"""Reference SQL (DuckDB dialect) for the answers plain SQL can state.

Each statement reads the raw inputs registered as views under their own
names (``state_sheet``, ``responses``, ``prompt_lines``) and is kept in a
``.sql`` file beside the code of the query it describes. Statements over case
results start from the shared steps in ``sources/landed_cases.sql`` (earliest
landing per url, decodable pages, one row per result, the default window),
which are prefixed as common table expressions. Parameterised answers are
stated for their default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parents[1]
_SOURCES = _HERE / "sources"
_OPERATORS = _HERE / "operators"
LANDED_CASES = _SOURCES / "landed_cases.sql"

# Statements over the raw tables alone.
PLAIN = {
    "load_states": _SOURCES / "load_states.sql",
    "first_pages": _SOURCES / "first_pages.sql",
    "merge_responses": _SOURCES / "merge_responses.sql",
    "rejected_responses": _SOURCES / "rejected_responses.sql",
    "refetched_urls": _OPERATORS / "refetched_urls.sql",
    "prompt_action_counts": _OPERATORS / "prompt_action_counts.sql",
    "prompt_commands": _OPERATORS / "prompt_commands.sql",
}
# Statements that read the shared case-result steps.
OVER_CASES = {
    "flatten_cases": _SOURCES / "flatten_cases.sql",
    "corpus_window": _SOURCES / "corpus_window.sql",
    "cases_per_jurisdiction": _OPERATORS / "cases_per_jurisdiction.sql",
    "nonstandard_dates": _OPERATORS / "nonstandard_dates.sql",
    "empty_case_bodies": _OPERATORS / "empty_case_bodies.sql",
    "duplicate_case_records": _OPERATORS / "duplicate_case_records.sql",
    "fetch_frontier": _OPERATORS / "fetch_frontier.sql",
    "tokens_by_date": _OPERATORS / "tokens_by_date.sql",
    "case_token_counts": _OPERATORS / "case_token_counts.sql",
    "date_axis": _OPERATORS / "date_axis.sql",
    "word_frequency": _OPERATORS / "word_frequency.sql",
    "match_count_by_date": _OPERATORS / "match_count_by_date.sql",
    "token_counts_by_date": _OPERATORS / "token_counts_by_date.sql",
    "vocabulary_by_date": _OPERATORS / "vocabulary_by_date.sql",
}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _over_cases(body: str) -> str:
    body = _strip_comments(body).strip()
    ctes = _strip_comments(LANDED_CASES.read_text()).strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body[5:]
    return "WITH " + ctes + "\n" + body


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement over the raw tables registered as views."""
    out = {name: path.read_text() for name, path in PLAIN.items()}
    out.update({name: _over_cases(path.read_text()) for name, path in OVER_CASES.items()})
    return out
