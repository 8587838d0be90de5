"""Reconciliation of advertising delivery feeds on Spark.

Three systems report the same campaigns: a demand-side platform (``dsp``, by
creative), an ad server (``ads``, by placement) and a rich-media server
(``rm``, by placement). A crosswalk links their IDs. This package cleans the
feeds, aligns them by reporting group, slice and day, and reports how far their
counts differ, with totals that count shared ad-server figures once.
"""

__version__ = "0.1.0"
