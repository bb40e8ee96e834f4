"""DuckDB SQL stating the expected result of the jobs that have one.

Each ``sql/<job>.sql`` file reads the stored tables as views named after
them (web_posts_raw, post_store, hit_store, listing_pages, article_html,
threat_terms, lexicon_docs) and returns what the job of the same name
returns, with the bundled jobs' default settings. Tests compare every job
with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job with a reference query."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
