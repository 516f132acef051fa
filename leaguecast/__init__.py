"""leaguecast: league standings, point-in-time team features, forecasting and
data-quality reports for many round-based competitions at once, on Spark.

Every job is a function from DataFrames (or a data folder) to a DataFrame, so
Catalyst plans the whole chain lazily and only the final action runs it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
