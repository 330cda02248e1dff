"""valora: a Spark-native engine for valuing flats from listing tables.

The package cleans listing tables, derives the categorical features of the
valuation model, fits and evaluates an elastic-net regression of log price per
square metre, stores the model as a portable coefficient table, and validates
and prices whole tables or streams of JSON valuation requests.  One feature
specification (:mod:`valora.spec`) drives training and scoring alike.

Layout:

* :mod:`valora.spec` - labels, bins, rules and messages as data.
* :mod:`valora.functions` - ``Column -> Column`` builders (labels, rules, JSON).
* :mod:`valora.sources` - readers and writers (tables, CSV, feeds, models, metrics).
* :mod:`valora.operators` - ``DataFrame -> DataFrame`` operators.
* :mod:`valora.plans` - named jobs over a folder of tables, ``(spark, folder)``.
* :mod:`valora.streaming` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
