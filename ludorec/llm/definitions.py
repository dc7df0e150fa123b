"""Simple, unoptimized DuckDB reference queries that tests compare some corpus jobs against."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

JACCARD_JOIN = (_SQL_DIR / "jaccard_join.sql").read_text(encoding="utf-8")
WARC_ROUND_TRIP = (_SQL_DIR / "warc_round_trip.sql").read_text(encoding="utf-8")
