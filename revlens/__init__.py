"""revlens: review and forum-post analytics as Spark DataFrame jobs.

Layout:
  sources/    readers for the landed inputs (review shards, catalogue, listing pages, lookups)
  functions/  Column-expression helpers (exact rounding, text normalisation, labels, metrics)
  operators/  reusable DataFrame operators (dedupe, keyword taxonomies, lexicon sentiment,
              phrase mentions, sentence split, statistics, upserts, data-quality checks)
  plans/      the jobs: review cleaning, star schema and reports, post mining, purchase-driver
              analysis, cohort analysis, data-quality checks and the whole export jobs
  streaming/  incremental versions of the review load and the listing feed
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
