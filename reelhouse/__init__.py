"""A Spark warehouse for movie ratings enriched from a title catalog.

Landed movie and rating lines are validated and deduplicated, movies are
matched to a title catalog in three tiers, five warehouse tables are loaded
idempotently, and rating reports are computed, all as DataFrame jobs.
"""
