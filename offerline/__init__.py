"""offerline: Spark jobs that land, normalise and report a retail deal feed.

The package turns landed feed pages, offer-detail responses and photo downloads
into the relational deal store (items, deals, brands, categories and their
bridges) with set-based keyed merges, and produces the joined deals report.
Everything is expressed with the DataFrame API so that Catalyst plans the work.
"""

__all__ = ["session", "schemas"]
