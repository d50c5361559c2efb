"""feedledger: a PySpark engine that turns car-park payment feeds into one ledger.

Three equipment providers deliver payments in different shapes: ParkTech on a
gross basis with an explicit discount, VendPark on a net basis with an implied
discount, EasyEntry on a gross basis with pound-sign text.  The package lands
their CSV files with lineage, repairs them, puts every payment on one VAT
basis in exact decimal arithmetic, checks data quality, and builds revenue,
settlement, payment-mix, discount, tax and period-comparison reports.

Layout:

* ``specs``      provider descriptions (columns, site keys, time patterns)
* ``functions``  column expressions: money, times, text
* ``sources``    table, CSV and published-table input/output
* ``operators``  DataFrame -> DataFrame steps: cleansing, conforming, marts
* ``plans``      jobs that take ``(spark, folder)`` and return a DataFrame
* ``streaming``  incremental landing and conforming with Structured Streaming
"""

__all__ = ["specs"]
