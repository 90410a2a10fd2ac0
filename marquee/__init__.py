"""marquee: royalty accounting and market analysis as Spark DataFrame jobs.

Two workloads share one package:

* Royalty accounting (``marquee.operators.feeds`` ... ``marquee.operators.ledger``,
  ``marquee.plans.royalty``): stack film sales from several storefront feeds, price them
  against licence contracts, tax and exchange rates, recoup up-front costs, and report what
  each rights holder is owed month by month.
* Market drivers (``marquee.operators.market``, ``marquee.operators.models``,
  ``marquee.plans.market``): reshape long city and store sheets, rank the correlations of
  city statistics with store measures, and fit and validate revenue models.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst sees the
whole plan and can prune columns, push filters into the Parquet scans and pick join
algorithms at run time.
"""

__all__ = ["schemas"]
