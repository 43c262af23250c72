"""snapledger: Spark jobs for catalogues that arrive as periodic full snapshots.

A catalogue (here: hosted language models with per-token prices) is captured
once a day as a full list.  The package lands and loads those snapshots, types
them into a staging table with exact decimal prices, keeps a Type 2 history of
every price and limit change, builds star-schema marts and market reports, and
runs data-quality checks that gate publication.  Everything is expressed with
DataFrames so that Catalyst plans the work and it scales with the data.

Sub-packages:

* ``functions``  column expressions (JSON scalars, safe casts, price maths)
* ``sources``    readers and writers for the landing area and the raw table
* ``operators``  generic DataFrame operators (dedup, SCD2, checks, ranking)
* ``plans``      the catalogue's tables, marts, reports and jobs
* ``streaming``  Structured Streaming versions of the daily jobs
"""

__version__ = "0.1.0"
