"""DuckDB reference queries for the columns expressible in SQL, used as an independent check on small datasets."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql(name: str) -> str:
    """Return the query in ``sql/<name>.sql`` as a complete statement, with the prepared ``corpus`` available as a CTE."""
    corpus, query = (
        (_SQL_DIR / f"{stem}.sql").read_text() for stem in ("corpus", name)
    )
    return f"WITH corpus AS (\n{corpus})\nSELECT * FROM (\n{query})"
