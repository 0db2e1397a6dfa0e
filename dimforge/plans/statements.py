"""SQL statements of query results, for checking the Spark builds with another engine.

Each ``<name>.sql`` file beside the build modules states, in plain SQL over the input tables, what
the build of that name returns. A streaming build's final result equals its batch counterpart's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

STREAM_EQUIVALENTS = {
    "prescriber_summary_stream": "prescriber_brand_summary",
    "load_audit_stream": "latest_load_per_table",
    "landing_feed_watch_stream": "latest_landing_file_per_feed",
}


def result_statements() -> dict[str, str]:
    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    for stream, batch in STREAM_EQUIVALENTS.items():
        out[stream] = out[batch]
    return out
