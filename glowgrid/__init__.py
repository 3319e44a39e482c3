"""glowgrid: commerce analytics for a cosmetics retailer, as Spark jobs.

The library turns a retailer's catalog, shopper, stock, social and cart tables
into answers: colour matching, face identity lookup, metric views, ranked
search, cart folding, pricing and stock analysis, trending and data quality.
Every job is a DataFrame plan; Python runs only as small helpers.
"""

__all__ = ["session"]
