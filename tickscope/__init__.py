"""tickscope: price time-series analytics on Spark DataFrames.

Scrape-to-chart workflow for price ticks: extract and validate observations
from saved quote pages and staging CSV files, keep daily open/high/low/close
summaries current (in batch or with Structured Streaming), match threshold
alerts, and compute trends, ranges, volatility, returns and time-of-day
profiles for one series or many.
"""

__version__ = "0.1.0"
