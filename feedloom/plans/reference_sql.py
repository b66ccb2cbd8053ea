"""Reference SQL (DuckDB dialect) stating what the fixed-answer jobs return.

Each ``sql/<job>.sql`` file holds one job's statement; its first line
names the shared common table expressions it reads (``sql/_<name>.sql``),
which are placed before it in a WITH clause.  A file that starts with
``-- all rows of:`` stands for the rows of the jobs it names together.  The statements read the
input tables under their own names (feed_posts, feed_lines, staged_files,
lexicon, tracked_terms) and serve as an independent check of the Spark
jobs.  ``sql/estimates`` holds the exact results of jobs that estimate, to
measure their error.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def compose(name: str) -> str:
    """The complete statement of job ``name``."""
    return statement((SQL_DIR / f"{name}.sql").read_text())


def statement(text: str) -> str:
    """The complete statement of a job's SQL, with the expressions that its first line names."""
    header, _, body = text.partition("\n")
    if header.startswith("-- all rows of:"):
        return " UNION ALL BY NAME ".join(f"(SELECT * FROM ({compose(job)}))" for job in header.split(":")[1].split())
    if not header.startswith("-- uses:"):
        raise ValueError("a statement must start with a '-- uses:' line")
    uses = header[len("-- uses:"):].split()
    body = body.strip()
    if not uses:
        return body
    ctes = ",\n".join(_fragment(u) for u in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql() -> dict[str, str]:
    """Statements of every job that has one, by job name."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
