"""yearpanel: Spark jobs for yearly indicator panels.

A panel holds one numeric observation per economy, indicator and year. The
package ingests paged JSON answers of a REST source that were landed as raw
pages, cleans and enriches them, derives latest values, year-over-year changes
and summaries, keeps four stored tables current through idempotent upserts, and
answers the analytical questions asked of those tables. Every job is a
DataFrame plan; the only Python that runs on executors is the HTTP fetch.
"""

__all__ = ["config", "schemas"]
