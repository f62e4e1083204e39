"""When a stop-loss or plateau rule would have sold each possible purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = "symbol string, buy_date date, sell_date date, outcome string, growth double"


def stop_loss_outcomes(prices: DataFrame, keep: float = 0.9, patience: int = 20) -> DataFrame:
    """One row per row of ``prices`` (``symbol, trade_date, price``; prices above 0, a date once per symbol).

    A purchase is sold at the symbol's first later bar priced at ``keep`` times
    its price or less ('stop_loss'), or at the end of ``patience`` bars in a row
    without a new high since the purchase ('plateau'), whichever comes first;
    else it is 'open' and valued at the symbol's last bar.

    A symbol's bars are one group: at most one a trading day, however many
    symbols there are.  All its purchases are settled in one pass over them.
    """

    def settle(bars):  # holds all it needs, so that workers need not have this library
        import heapq

        import numpy as np
        import pandas as pd

        bars = bars.sort_values("trade_date", ignore_index=True)
        price, count = bars["price"].tolist(), len(bars)
        stopped, higher = [count] * count, [count] * count
        held, below = [], []  # purchases not stopped yet, highest limit first; bars without a higher one yet
        for day, now in enumerate(price):
            while held and -held[0][0] >= now:
                stopped[heapq.heappop(held)[1]] = day
            while below and price[below[-1]] < now:
                higher[below.pop()] = day
            heapq.heappush(held, (-keep * now, day))
            below.append(day)
        stalled = [count] * (count + 1)
        for day in reversed(range(count)):  # a new high in time passes the wait on to that bar
            stalled[day] = stalled[higher[day]] if higher[day] <= day + patience else min(day + patience, count)
        stop, stall = np.array(stopped), np.array(stalled[:count])
        sold = np.minimum(np.minimum(stop, stall), count - 1)
        outcome = np.where(np.minimum(stop, stall) == count, "open", np.where(stop <= stall, "stop_loss", "plateau"))
        values = bars["price"].to_numpy()
        return pd.DataFrame({"symbol": bars["symbol"], "buy_date": bars["trade_date"],
                             "sell_date": bars["trade_date"].to_numpy()[sold], "outcome": outcome,
                             "growth": values[sold] / values})

    return prices.select("symbol", "trade_date", F.col("price").cast("double")).groupBy("symbol").applyInPandas(settle, OUTCOMES)
