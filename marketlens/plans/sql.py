"""Shared fragments of the DuckDB reference SQL that the tests compare with.

Each job module keeps the full reference statement for its jobs as a
top-level constant; these fragments are the common CTEs they start from.
The statements read the tables as views named after them.
"""

# Current bars: the latest load of each (symbol, trade_date).
CURRENT_BARS = """cur AS (
  SELECT * FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) = 1
)"""

# change and factor of each current bar, null for unusable prices.
VALUED_BARS = """valued AS (
  SELECT *, CASE WHEN change IS NOT NULL AND open <> 0 THEN 1 + change / open END AS factor
  FROM (SELECT *, CASE WHEN open IS NOT NULL AND adj_close IS NOT NULL
                        AND NOT isnan(open) AND NOT isnan(adj_close)
                       THEN adj_close - open END AS change
        FROM cur)
)"""

# The shared calendar ranked newest first.
CALENDAR = """cal AS (
  SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date DESC) - 1 AS INTEGER) AS day_rank
  FROM (SELECT DISTINCT trade_date FROM daily_bars)
)"""


def momentum_positions(budget: float, window: int, timing: str = "next_day") -> str:
    """CTEs ``pairs``, ``alloc`` and ``pos`` of the momentum backtest."""
    step = "- 1" if timing == "next_day" else "+ 1"
    return f"""pairs AS (
  SELECT s.trade_date AS signal_date, t.trade_date, s.day_rank AS signal_rank, t.day_rank AS trade_rank
  FROM cal s JOIN cal t ON t.day_rank = s.day_rank {step}
  WHERE greatest(s.day_rank, t.day_rank) < {window}
),
alloc AS (
  SELECT g.trade_date AS signal_date, g.symbol, p.trade_date,
         {budget} * g.change / sum(g.change) OVER (PARTITION BY g.trade_date) AS amount
  FROM valued g JOIN pairs p ON p.signal_date = g.trade_date
  WHERE g.change > 0
),
pos AS (
  SELECT a.*, v.factor,
         CASE WHEN v.factor IS NOT NULL THEN a.amount * v.factor ELSE 0.0 END AS value,
         v.factor IS NOT NULL AS filled,
         CASE WHEN v.factor IS NULL THEN a.amount ELSE 0.0 END AS unfilled,
         CASE WHEN v.symbol IS NULL THEN 'no_bar' WHEN v.factor IS NULL THEN 'no_factor' END AS reason
  FROM alloc a LEFT JOIN valued v ON v.symbol = a.symbol AND v.trade_date = a.trade_date
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
