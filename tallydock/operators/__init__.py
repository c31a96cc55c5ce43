"""DataFrame transformations: audits, marts, enrichment and analyses."""
