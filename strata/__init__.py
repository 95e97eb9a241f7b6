"""strata: layered cleaning, star modelling and reporting for screening-questionnaire data on Spark.

The package turns delivered questionnaire rows into a raw layer, a cleaned and
deduplicated layer and a star schema, then answers quality and outcome-rate
questions over them.  Everything is expressed with Spark DataFrame operations so
that Catalyst plans the work and the same code runs on a laptop or a cluster.

Layout:

* ``strata.functions`` - column expressions (cleaning rules, exact rounding, UTC calendar helpers).
* ``strata.sources``   - table readers and writers, CSV and uploaded-text parsing.
* ``strata.operators`` - generic DataFrame -> DataFrame operators (cleaning, keys, star joins, rates, quality).
* ``strata.plans``     - the screening jobs and reports built from the operators.
* ``strata.streaming`` - Structured Streaming versions of the landing, cleaning and monitoring jobs.
"""

__version__ = "0.1.0"
