"""lectern: content-catalog analytics on Spark DataFrames.

Flat talk, detail, tag and link tables become a nested catalog; the catalog feeds
theme selection, chronological learning paths, "watch next" suggestions, tag search
pages, key-phrase extraction and bulk account validation.  Every operator is a
DataFrame -> DataFrame function, so whole jobs stay one lazy plan for Catalyst.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
