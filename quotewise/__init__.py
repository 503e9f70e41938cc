"""Exchange-rate quote pipeline on Spark.

Raw poll responses land as JSON; `bronze` keeps every quote as received,
`silver` keeps cleaned, deduplicated quotes in local time, and `gold` holds
per-quote metrics (spread, mid price, quote-to-quote change, trend and gap to
the day's official close). Each layer is built from DataFrame operators in
`quotewise.operators`, composed into jobs in `quotewise.plans`, with stream
forms in `quotewise.streaming`.
"""

__all__ = ["config"]
