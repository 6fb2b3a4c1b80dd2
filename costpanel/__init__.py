"""costpanel: hospital cost reports into entity-year panels and treatment-effect estimates, on Spark.

Layers:

* :mod:`costpanel.sources` reads the raw tables (declared schemas) and writes stage tables;
* :mod:`costpanel.functions` holds column expressions (parsing, missing-value aware aggregates);
* :mod:`costpanel.operators` holds the DataFrame operators: extraction, harmonisation,
  consolidation, pricing, strata, summaries and data-quality checks;
* :mod:`costpanel.estimators` holds the effect estimators (matching, weighting, regression);
* :mod:`costpanel.plans` composes them into named jobs over a folder of tables;
* :mod:`costpanel.streaming` keeps the wide report table and the panel current as files arrive.
"""

__version__ = "0.1.0"
