"""DuckDB SQL that states, over raw rows, what several profiling jobs return.

Each query's SQL lives in sql/<query>.sql. The shared building blocks (every cell's text form,
per-column metrics, frequency tables, ranked lists, quartiles) are prepended as common table
expressions, so every statement is self-contained over views named after the tables. The SQL
computes each metric per column over raw rows and never reads a frequency table of ours, so it
checks the Spark plans independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Common table expressions in dependency order: (name, file).
SHARED = (
    ("cells", "profiled_cells"),
    ("column_metrics", "column_metrics"),
    ("value_frequencies", "value_frequencies"),
    ("pattern_frequencies", "pattern_frequencies"),
    ("column_modes", "column_modes"),
    ("popular_patterns", "popular_patterns"),
    ("rare_patterns", "rare_patterns"),
    ("numeric_quartiles", "numeric_quartiles"),
)

_BUILDING_BLOCKS = {"profiled_cells", "column_metrics"}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    body = _text(name)
    ctes = [f"{cte} AS (\n{_text(file)}\n)" for cte, file in SHARED if file != name]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _BUILDING_BLOCKS)
    return {name: reference_sql(name) for name in names}
