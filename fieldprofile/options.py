"""Run parameters of a profile."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ProfileOptions:
    """Limits and switches shared by every profiling operator.

    max_char_length: characters kept of each value in modes and patterns; a value whose UTF-8
        length in bytes exceeds it is marked with '...'.
    max_patterns / max_modes: length of the pattern lists and of the modes list.
    precision: decimals of fill_rate, ave_length, numeric_mean and numeric_std_dev (half up).
    version: text stamped into the report's ver column.
    ignore_blanks: infer types and rank lists over filled cells only (NULL and '' left out).
    rank_partitions: range partitions used by exact quartile selection; None uses the
        session's spark.sql.shuffle.partitions.
    """

    max_char_length: int = 100
    max_patterns: int = 5
    max_modes: int = 5
    precision: int = 4
    version: str = "1.0.0"
    ignore_blanks: bool = False
    rank_partitions: int | None = None

    def __post_init__(self) -> None:
        for name in ("max_char_length", "max_patterns", "max_modes"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.precision < 0:
            raise ValueError("precision must not be negative")
