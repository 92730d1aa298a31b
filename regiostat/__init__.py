"""Regional public-health reporting on Spark.

The package turns daily full snapshots of case and vaccination records and a
district register into a small star schema (``districts``, ``cases``,
``vaccinations``), checks it before publishing, and answers reporting
questions such as seven-day incidence per 100,000 residents or cumulative
vaccination coverage per district.

Layout:

* ``functions`` - column expressions (strict parsing, state lookup, rates, HTML links)
* ``sources``   - readers and writers for the landed inputs
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
* ``plans``     - the tables, reports and jobs composed from them
* ``streaming`` - Structured Streaming variants of the refresh jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
