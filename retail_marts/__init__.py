"""retail_marts: a marketplace retail warehouse built on Spark DataFrames.

The library loads a stage of CSV deliveries into typed raw tables (setting
malformed lines aside), cleans them through staging views, publishes a star
schema (one item-grain fact and customer, product and calendar dimensions),
checks it with quality gates and computes the dashboard reports: revenue
trends, category rankings, regional breakdowns and delivery KPIs.

Sub-packages:

* ``sources``   - raw tables, the CSV stage, tolerant CSV loading, the warehouse catalog
* ``functions`` - column expressions shared by the models (dates, money, CSV fields)
* ``operators`` - DataFrame -> DataFrame models: staging, marts, star joins,
  gates, reports, approximate counts and table layout
* ``plans``     - whole jobs: the full build, the daily refresh, stage loads,
  dashboard refresh and the query entry points over a folder of raw tables
* ``streaming`` - Structured Streaming versions of the stage load, the fact
  build and the monthly revenue trend
"""

__version__ = "0.1.0"
