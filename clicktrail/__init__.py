"""clicktrail: web and product analytics on Spark DataFrames.

The package turns a date-sharded, nested web-analytics event export into the
reports a product team reads: cohort retention, session journeys, product-view
and search-click reports, first-touch channels, per-user conversion features,
sign-up models and review-tag statistics.

Layout:

- ``sources``: readers and writers for the export, reviews and side tables.
- ``functions``: Column-level helpers (parameter lookup, URL rules, text).
- ``operators``: DataFrame-to-DataFrame analyses.
- ``plans``: jobs that read tables from a folder and run an analysis end to end.
- ``streaming``: Structured Streaming jobs over the intraday export.
"""

from clicktrail.config import DEFAULT_SITE, SiteConfig

__all__ = ["DEFAULT_SITE", "SiteConfig"]
