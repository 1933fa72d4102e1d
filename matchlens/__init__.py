"""matchlens: Spark jobs for esports match telemetry.

Builds validated match, player and per-sample tables from landed match documents
and decoded replays, and answers questions over them for every player of every
match at once: leaderboards, per-minute economy curves, movement and income
grids, attribution of income to neutral camp zones, and data-quality checks.
"""

__version__ = "0.1.0"
